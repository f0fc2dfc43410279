SELECT reliability_score, count(*) AS records,
    round_even(10000 * count(*) / sum(count(*)) OVER (), 0) / 100 AS "percent",
    "percent" || '%' AS percent_label
FROM transfer_facts
GROUP BY reliability_score
