-- uses: legacy_class_evidence
SELECT * FROM legacy_class_evidence WHERE reporting_year < 2012
