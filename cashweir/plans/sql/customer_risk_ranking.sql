-- uses: monthly_loan_scores, clean_customers
SELECT customer_id, region, segment,
    outstanding_balance, utilisation_ratio, days_past_due, missed_payments_12m, risk_score, risk_band,
    dense_rank() OVER (ORDER BY risk_score DESC) AS risk_rank_dense,
    ntile(20) OVER (ORDER BY risk_score DESC, outstanding_balance DESC NULLS LAST, customer_id) AS risk_ventile,
    (risk_ventile = 1)::INT AS top_5pct_flag
FROM (SELECT DISTINCT ON (customer_id) * FROM monthly_loan_scores ORDER BY snapshot_date DESC, row_id DESC)
JOIN clean_customers USING (customer_id)
