-- uses: clean_customers, customer_risk_profile
SELECT
    grouping(c.region) = 0 AS by_region,
    grouping(c.segment) = 0 AS by_segment,
    c.region, c.segment,
    count(DISTINCT customer_id) AS total_customers,
    coalesce(sum(outstanding_balance), 0)::DECIMAL(28, 2) AS total_exposure,
    count(DISTINCT customer_id) FILTER (risk_score >= 60) AS high_risk_customers,
    high_risk_customers / nullif(total_customers, 0) AS high_risk_rate,
    coalesce(sum(outstanding_balance) FILTER (days_past_due >= 30), 0)::DECIMAL(28, 2) AS exposure_30plus_dpd,
    exposure_30plus_dpd / nullif(total_exposure, 0) AS exposure_30plus_dpd_pct,
    sum(risk_score) / count(risk_score) AS average_risk_score,
    coalesce(sum(outstanding_balance) FILTER (top_5pct_flag = 1), 0)::DECIMAL(28, 2) AS top_5pct_exposure,
    count(DISTINCT customer_id) FILTER (risk_score >= 60 AND c.vulnerability_flag = 1)
        AS vulnerable_high_risk_customers
FROM clean_customers c
LEFT JOIN customer_risk_profile USING (customer_id)
GROUP BY CUBE (c.region, c.segment)
