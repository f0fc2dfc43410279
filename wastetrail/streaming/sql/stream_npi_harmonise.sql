-- uses: npi_delivered_records
SELECT * EXCLUDE (delivery_no) FROM npi_delivered_records WHERE delivery_no = 1
