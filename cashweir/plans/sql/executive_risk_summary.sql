-- uses: customer_risk_ranking
SELECT region, risk_band,
    count(*) AS customers,
    sum(outstanding_balance)::DECIMAL(28, 2) AS exposure,
    sum(risk_score) / count(risk_score) AS average_risk_score,
    coalesce(sum(outstanding_balance) FILTER (days_past_due >= 30), 0)::DECIMAL(28, 2) AS exposure_30plus_dpd,
    (((count(*) FILTER (days_past_due >= 30) * 100000 // count(*) + 5) // 10) * 0.0001)::DECIMAL(9, 4)
        AS customer_arrears_rate
FROM customer_risk_ranking
GROUP BY ALL
