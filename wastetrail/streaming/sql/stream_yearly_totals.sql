-- uses: records_conformed
SELECT country, reporting_year, generic_transfer_class_id, count(*) AS records,
    coalesce(sum(kg), 0)::DOUBLE AS total_kg,
    coalesce(
        sum(kg * reliability_score) FILTER (kg > 0) / sum(kg) FILTER (kg > 0),
        avg(reliability_score)) AS mean_reliability,
    make_timestamp(epoch_us(max(landed_at))) AS last_landed_at
FROM records_conformed
JOIN (SELECT line_id, landed_at, transfer_amount_kg::DECIMAL(28, 2) AS kg FROM staged_records)
    USING (line_id)
GROUP BY ALL
