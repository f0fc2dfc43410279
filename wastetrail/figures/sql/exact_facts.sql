SELECT *, transfer_amount_kg::DECIMAL(28, 2) AS kg,
    CASE
        WHEN generic_transfer_class_name IN ('Surface impoundment', 'Underground injection',
            'Storage', 'Other disposal', 'Landfill') THEN 'Disposal'
        WHEN generic_transfer_class_name IN ('Destruction', 'Other treatment') THEN 'Treatment'
        WHEN generic_transfer_class_name IN ('Energy recovery', 'Sewerage', 'Recycling')
            THEN generic_transfer_class_name
    END AS tier,
    generic_transfer_class_name || generic_substance_name || generic_sector_name IS NOT NULL
        AS fully_named
FROM transfer_facts
