-- uses: loan_risk_scores, customer_risk_profile
SELECT region,
    CASE WHEN score < 40 THEN 'Low' WHEN score < 60 THEN 'Medium' WHEN score < 75 THEN 'High'
        ELSE 'Critical' END AS behaviour_band,
    risk_band,
    count(*) AS loans,
    coalesce(sum(outstanding_balance), 0)::DECIMAL(28, 2) AS exposure
FROM customer_risk_profile
JOIN (
    SELECT loan_id,
        round((utilisation_points + arrears_points + missed_points + affordability_points)::DECIMAL(18, 6), 1) AS score
    FROM loan_risk_scores
) USING (loan_id)
WHERE vulnerability_flag = 1
GROUP BY ALL
