-- uses: customer_risk_profile
SELECT
    (least(floor(utilisation_ratio * 10), 20) * 0.1)::DECIMAL(7, 1) AS utilisation_from,
    (least(floor(affordability_ratio * 10), 20) * 0.1)::DECIMAL(7, 1) AS affordability_from,
    risk_band,
    count(*) AS loans,
    coalesce(sum(outstanding_balance), 0)::DECIMAL(28, 2) AS exposure
FROM customer_risk_profile
GROUP BY ALL
