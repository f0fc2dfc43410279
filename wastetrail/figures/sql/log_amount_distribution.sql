-- uses: log_amounts
SELECT reporting_year, generic_transfer_class_name, count(*) AS records, min(value) AS ln_min,
    quantile_cont(value, 0.25) AS ln_q1, quantile_cont(value, 0.5) AS ln_median,
    quantile_cont(value, 0.75) AS ln_q3, max(value) AS ln_max
FROM log_amounts
GROUP BY ALL
