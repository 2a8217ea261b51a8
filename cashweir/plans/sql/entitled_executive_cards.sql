-- uses: user_grants, clean_customers, customer_risk_profile
SELECT user_principal,
    count(DISTINCT customer_id) AS total_customers,
    count(DISTINCT customer_id) FILTER (risk_score >= 60) AS high_risk_customers,
    high_risk_customers / nullif(total_customers, 0) AS high_risk_rate,
    coalesce(sum(outstanding_balance), 0)::DECIMAL(28, 2) AS total_exposure,
    coalesce(sum(outstanding_balance) FILTER (days_past_due >= 30), 0)::DECIMAL(28, 2) AS exposure_30plus_dpd,
    exposure_30plus_dpd / nullif(total_exposure, 0) AS exposure_30plus_dpd_pct
FROM user_grants
LEFT JOIN clean_customers USING (region)
LEFT JOIN customer_risk_profile USING (customer_id)
GROUP BY user_principal
