-- uses: common_records as staged_records, snowflake_normalise
SELECT * FROM snowflake_normalise
