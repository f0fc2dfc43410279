-- uses: records_conformed
SELECT *, transfer_amount_kg::DECIMAL(28, 2) AS kg FROM records_conformed WHERE kg > 0
