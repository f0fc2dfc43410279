-- uses: exact_facts
SELECT tier AS hierarchy_name, count(*) AS records,
    round_even(10000 * count(*) / (SELECT count(*) FROM transfer_facts), 0) / 100 AS "percent"
FROM exact_facts
WHERE tier IS NOT NULL
GROUP BY tier
