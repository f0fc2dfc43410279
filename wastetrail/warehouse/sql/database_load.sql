-- uses: row_verdicts
SELECT table_name, count(verdict) AS rows_offered,
    count(*) FILTER (verdict = 'invalid') AS rows_invalid,
    count(*) FILTER (verdict = 'blocked') AS rows_blocked,
    count(*) FILTER (verdict = 'loaded') AS rows_loaded
FROM unnest([
    'register_system', 'generic_sector', 'national_sector', 'national_generic_sector', 'facility',
    'generic_substance', 'national_substance', 'national_generic_substance', 'chemical_in_category',
    'generic_substance_chemical_in_category', 'generic_transfer_class', 'national_transfer_class',
    'national_generic_transfer_class', 'transfer_record']) AS declared (table_name)
LEFT JOIN row_verdicts USING (table_name)
GROUP BY ALL
