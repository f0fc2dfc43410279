-- uses: npi_delivered_records
SELECT * EXCLUDE (delivery_no, record_id) FROM npi_delivered_records
