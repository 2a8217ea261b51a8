-- uses: current_loans, clean_customers, loan_risk_scores
SELECT loan_id, customer_id, outstanding_balance,
    CASE
        WHEN deliveries IS NULL THEN 'unknown_customer'
        WHEN utilisation_ratio IS NULL THEN 'missing_utilisation_ratio'
        WHEN days_past_due IS NULL THEN 'missing_days_past_due'
        WHEN missed_payments_12m IS NULL THEN 'missing_missed_payments_12m'
        ELSE 'missing_vulnerability_flag'
    END AS reason
FROM current_loans
LEFT JOIN clean_customers USING (customer_id)
ANTI JOIN loan_risk_scores USING (loan_id)
