-- uses: held_out_records as targets, early_evidence as evidence, closest_classes
SELECT evidence_level, national_transfer_class_name AS true_class, imputed_class,
    count(*) AS records, coalesce(sum(transfer_amount_kg::DECIMAL(28, 2)), 0)::DOUBLE AS total_kg
FROM targets
LEFT JOIN closest_classes USING (national_facility_id, national_sector_code, national_substance_id)
GROUP BY ALL
