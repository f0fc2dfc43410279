-- Compares every row of "targets" with every row of "evidence"; the user of this defines both.
WITH scores AS (
    SELECT t.*, e.national_transfer_class_name AS imputed_class,
        CASE
            WHEN t.national_substance_id <> e.national_substance_id
                THEN if(t.national_facility_id = e.national_facility_id, 0, -1)
            WHEN t.national_facility_id = e.national_facility_id THEN 7
            ELSE coalesce(list_max([
                digits FOR digits IN [2, 3, 4, 5, 6]
                IF left(t.national_sector_code::VARCHAR, digits)
                    = left(e.national_sector_code::VARCHAR, digits)]), 1)
        END AS evidence_level,
        count(*) * sum(coalesce(e.transfer_amount_kg, 0)::DECIMAL(24, 2)) AS score
    FROM (
        SELECT DISTINCT national_facility_id, national_sector_code, national_substance_id
        FROM targets) AS t, evidence AS e
    GROUP BY 1, 2, 3, 4, 5
)
SELECT * EXCLUDE (score)
FROM scores
QUALIFY row_number() OVER (
    PARTITION BY national_facility_id, national_sector_code, national_substance_id
    ORDER BY evidence_level DESC, score DESC, imputed_class) = 1
