-- uses: tri_yearly_totals, sector_vintage_mapping
SELECT totals.* REPLACE (coalesce(mapped_code, national_sector_code) AS national_sector_code),
    totals.national_sector_code AS reported_code
FROM tri_yearly_totals AS totals
LEFT JOIN sector_vintage_mapping ON classification = 'USA_NAICS' AND code = national_sector_code
