-- uses: monthly_loan_scores
SELECT loan_id, year_month, customer_id, snapshot_date, risk_score, risk_band,
    if(first_default <= snapshot_date + 180, 1, 0) AS defaulted,
    if(defaulted = 1, first_default - snapshot_date, NULL)::INT AS days_to_default
FROM monthly_loan_scores
LEFT JOIN (SELECT loan_id, min(default_date) AS first_default FROM loan_defaults GROUP BY loan_id) USING (loan_id)
WHERE first_default IS NULL OR first_default > snapshot_date
