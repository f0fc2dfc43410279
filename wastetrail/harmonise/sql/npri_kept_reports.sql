-- uses: npri_screened_reports
SELECT *, quantity::VARCHAR::DECIMAL(26, 10) * factor AS kg
FROM npri_screened_reports
WHERE fate = 'kept'
