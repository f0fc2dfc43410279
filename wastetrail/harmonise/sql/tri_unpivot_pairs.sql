-- uses: tri_transfers
SELECT * EXCLUDE (row_no, kg) REPLACE (amount::DOUBLE AS amount) FROM tri_transfers
