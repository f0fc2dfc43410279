-- uses: row_verdicts, snowflake_normalise
SELECT reporting_year, verdict, count(*) AS records,
    coalesce(sum(transfer_amount_kg::DECIMAL(28, 2)), 0)::DOUBLE AS total_kg
FROM snowflake_normalise
JOIN row_verdicts ON table_name = 'transfer_record' AND row_key = transfer_record_id::VARCHAR
GROUP BY ALL
