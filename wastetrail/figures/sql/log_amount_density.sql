-- uses: log_amounts
WITH points AS (
    SELECT *, low - 2 * bandwidth + (high - low + 4 * bandwidth) * point_no / 99 AS ln_kg
    FROM (
        SELECT reporting_year, generic_transfer_class_name, min(value) AS low, max(value) AS high,
            stddev_samp(value) * pow(count(*), -0.2) AS bandwidth,
            unnest(range(100))::INT AS point_no
        FROM log_amounts
        GROUP BY reporting_year, generic_transfer_class_name)
    WHERE low < high
)
SELECT reporting_year, generic_transfer_class_name, point_no, bandwidth, ln_kg,
    avg(exp(-pow((ln_kg - value) / bandwidth, 2) / 2) / (bandwidth * sqrt(2 * pi()))) AS density
FROM points JOIN log_amounts USING (reporting_year, generic_transfer_class_name)
GROUP BY ALL
