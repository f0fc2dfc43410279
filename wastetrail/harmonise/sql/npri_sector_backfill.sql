-- uses: npri_placed_reports as canadian_rows, filled_sectors
SELECT * FROM filled_sectors
