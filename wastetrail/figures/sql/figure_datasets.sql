-- uses: reliability_frequency, class_frequency, hierarchy_frequency, log_amount_distribution
-- uses: class_share_by_country, top_sector_yearly_flows, top_sector_class_heatmap
-- uses: class_share_by_year, substance_yearly_flows
SELECT 'reliability_frequency' AS figure, reliability_score::VARCHAR AS category, '' AS series,
    "percent" AS value
FROM reliability_frequency
UNION ALL
SELECT 'class_frequency', generic_transfer_class_name, '', "percent" FROM class_frequency
UNION ALL
SELECT 'hierarchy_frequency', hierarchy_name, '', "percent" FROM hierarchy_frequency
UNION ALL
SELECT 'log_amount_distribution', reporting_year::VARCHAR, generic_transfer_class_name, ln_median
FROM log_amount_distribution
UNION ALL
SELECT 'class_share_by_country', country_name, generic_transfer_class_name, "percent"
FROM class_share_by_country
UNION ALL
SELECT 'top_sector_yearly_flows', reporting_year::VARCHAR, generic_sector_name, total_kg
FROM top_sector_yearly_flows
UNION ALL
SELECT 'top_sector_class_heatmap', generic_sector_name, generic_transfer_class_name, ln_kg
FROM top_sector_class_heatmap
UNION ALL
SELECT 'class_share_by_year', generic_transfer_class_name, unnest(['1987', '2005', '2019']),
    unnest([percent_1987, percent_2005, percent_2019])
FROM class_share_by_year
UNION ALL
SELECT 'substance_yearly_flows', reporting_year::VARCHAR,
    chart_title || unnest(['/AUS', '/CAN', '/USA']), unnest([australia_kg, canada_kg, usa_kg])
FROM substance_yearly_flows
