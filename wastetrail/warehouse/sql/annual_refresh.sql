SELECT country, reporting_year,
    CASE WHEN bool_and(delivered) THEN 'added' WHEN bool_or(delivered) THEN 'replaced'
        ELSE 'unchanged' END AS action,
    count(*) FILTER (NOT delivered) AS rows_before, count(*) AS rows_after,
    coalesce(sum(transfer_amount_kg::DECIMAL(28, 2)), 0)::DOUBLE AS total_kg
FROM (SELECT *, epoch(landed_at) >= epoch(DATE '2020-01-01') AS delivered FROM staged_records)
GROUP BY ALL
