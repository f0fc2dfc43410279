SELECT
    unnest(['reporting_year', 'transfer_amount_kg', 'reliability_score',
        'generic_transfer_class_name', 'generic_substance_name', 'generic_sector_name', 'country'])
        AS column_name,
    count(*) AS total_rows,
    unnest([count(reporting_year), count(transfer_amount_kg), count(reliability_score),
        count(generic_transfer_class_name), count(generic_substance_name),
        count(generic_sector_name), count(country)]) AS non_null_rows,
    unnest([count(DISTINCT reporting_year), count(DISTINCT transfer_amount_kg),
        count(DISTINCT reliability_score), count(DISTINCT generic_transfer_class_name),
        count(DISTINCT generic_substance_name), count(DISTINCT generic_sector_name),
        count(DISTINCT country)]) AS distinct_values,
    unnest([min(reporting_year), min(transfer_amount_kg), min(reliability_score)]) AS min_value,
    unnest([max(reporting_year), max(transfer_amount_kg), max(reliability_score)]) AS max_value
FROM transfer_facts
