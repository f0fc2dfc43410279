SELECT *,
    CASE country WHEN 'AUS' THEN 'NPI' WHEN 'CAN' THEN 'NPRI' WHEN 'USA' THEN 'TRI' END AS register,
    if(country = 'AUS', 'ANZSIC', country || '_NAICS') AS classification
FROM staged_records
