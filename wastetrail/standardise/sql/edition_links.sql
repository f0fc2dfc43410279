SELECT classification, from_year AS edition, try_cast(from_code AS INT) AS code,
    try_cast(to_code AS INT) AS successor, min(line_no) AS line_no
FROM sector_concordance
WHERE kind = 'vintage' AND classification IS NOT NULL AND from_year IN (1997, 2002, 2007, 2012)
    AND code > 0 AND successor > 0
GROUP BY ALL
