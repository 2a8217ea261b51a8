-- uses: loan_risk_scores, current_loans, clean_customers, customer_affordability, band_actions
SELECT customer_id, full_name, region, segment, annual_income, vulnerability_flag,
    loan_id, outstanding_balance, utilisation_ratio, days_past_due, missed_payments_12m,
    annual_inflows, annual_outflows, affordability_ratio, risk_score, risk_band, recommended_action,
    row_number() OVER (ORDER BY risk_score DESC, outstanding_balance DESC NULLS LAST, customer_id, loan_id)
        AS risk_rank,
    (risk_rank <= ceil(count(*) OVER () / 20))::INT AS top_5pct_flag
FROM loan_risk_scores
JOIN current_loans USING (loan_id, customer_id)
JOIN clean_customers USING (customer_id)
JOIN customer_affordability USING (customer_id)
JOIN band_actions USING (risk_band)
