-- uses: full_rebuild as transfer_facts, figure_datasets
SELECT * FROM figure_datasets
