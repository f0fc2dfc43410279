WITH runs (layout, first_position, names) AS (
    VALUES
        ('3a', 102, [
            'storage_only', 'solidify_metals', 'wastewater_metals', 'solidify_metal_compounds',
            'wastewater_metal_compounds', 'injection', 'injection_class_1', 'injection_class_2_5',
            'landfill_or_impoundment', 'impoundment', 'impoundment_rcra', 'impoundment_other',
            'landfill_other', 'landfill_rcra', 'land_treatment', 'land_other', 'management_other',
            'broker_disposal', 'disposal_unknown']),
        ('3a', 141, [
            'solvent_recovery', 'metal_recovery', 'reuse_other', 'acid_regeneration',
            'broker_recycling']),
        ('3a', 152, ['energy_recovery', 'broker_energy']),
        ('3a', 157, [
            'solidify_nonmetals', 'incineration', 'incineration_low_fuel', 'wastewater_nonmetals',
            'treatment_other', 'broker_treatment']),
        ('3b', 90, ['potw_total']),
        ('3c', 80, [
            'potw_total', 'potw_streams', 'potw_other_activities', 'potw_air',
            'potw_sludge_disposal', 'potw_sludge_burnt_metals', 'potw_sludge_farmland',
            'potw_unknown_disposal']),
        ('3c', 99, ['potw_unknown_treatment', 'potw_sludge_burnt_nonmetals', 'potw_estimated'])
), amounts AS (
    SELECT layout, unnest(names) AS column_name,
        (first_position + 2 * (generate_subscripts(names, 1) - 1))::INT AS place
    FROM runs
), identities (layout, places) AS (
    VALUES ('3a', [1, 3, 4, 8, 29, 56]), ('3b', [1, 3, 4, 8, 29, 56]), ('3c', [1, 3, 4, 8, 12, 39])
)
SELECT *, 'amount' AS kind FROM amounts
UNION ALL
SELECT layout, column_name || '_basis', place + 1, 'basis' FROM amounts
UNION ALL
SELECT layout,
    unnest([
        'national_facility_id', 'national_substance_id', 'national_substance_name', 'units',
        'reporting_year', 'national_sector_code']),
    unnest(places), 'identity'
FROM identities
