-- uses: customer_risk_profile, user_grants
SELECT loan_id, customer_id, region, segment, outstanding_balance, risk_score, risk_band, risk_rank, top_5pct_flag
FROM customer_risk_profile
WHERE region IN (SELECT region FROM user_grants WHERE user_principal = 'analyst01@bank.example')
