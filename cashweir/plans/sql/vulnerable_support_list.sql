-- uses: riskiest_loans
SELECT customer_id, region,
    row_number() OVER (PARTITION BY region ORDER BY risk_rank) AS list_position,
    loan_id, risk_score, risk_band, recommended_action, exposure
FROM riskiest_loans
WHERE vulnerability_flag = 1 AND high_risk
