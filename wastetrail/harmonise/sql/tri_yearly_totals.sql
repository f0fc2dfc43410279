-- uses: tri_transfers
-- Halving a value that lies on a tie, rounding it and doubling it again rounds half-even.
WITH scored AS (
    SELECT *,
        CASE WHEN basis IN ('M', 'M1', 'M2') THEN 1 WHEN basis IN ('E', 'E1', 'E2') THEN 2
            WHEN basis = 'C' THEN 3 WHEN basis = 'O' THEN 4 ELSE 5 END AS score,
        replace(kg::VARCHAR, '.', '')::HUGEINT AS weight
    FROM tri_transfers
    WHERE COLUMNS('^(kg|reporting_year|national_.*)$') IS NOT NULL
), sums AS (
    SELECT reporting_year, national_facility_id, national_sector_code,
        national_substance_id AS reported_substance_id, national_substance_name,
        national_transfer_class_name, sum(kg) AS total,
        if(sum(weight) = 0, sum(score), sum(weight * score)) AS top,
        if(sum(weight) = 0, count(*), sum(weight)) AS bottom
    FROM scored
    GROUP BY ALL
)
SELECT * EXCLUDE (total, top, bottom),
    ltrim(reported_substance_id, '0') AS national_substance_id,
    if(abs(total) % 0.01 = 0.005, round(total * 0.5, 2) * 2, round(total, 2))::DOUBLE
        AS transfer_amount_kg,
    if(abs(top % bottom) * 2 = abs(bottom), round(top / bottom / 2) * 2, round(top / bottom))::INT
        AS reliability_score
FROM sums
