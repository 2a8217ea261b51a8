-- uses: clean_customers, current_accounts, latest_balance, customer_affordability, rolling_3m_cashflow
-- uses: riskiest_loans
SELECT customer_id, c.region, c.segment, c.vulnerability_flag,
    coalesce(account_count, 0) AS account_count,
    coalesce(total_balance, 0)::DECIMAL(28, 2) AS total_balance,
    flows.affordability_ratio, savings_rate, rolling_3m_net_cashflow,
    coalesce(loan_count, 0) AS loan_count,
    coalesce(exposure, 0) AS exposure,
    risk_rank, risk_score, risk_band, missed_payments_12m, recommended_action
FROM clean_customers c
JOIN customer_affordability flows USING (customer_id)
JOIN rolling_3m_cashflow USING (customer_id)
LEFT JOIN riskiest_loans USING (customer_id)
LEFT JOIN (
    SELECT customer_id, count(*) AS account_count, sum(closing_balance) AS total_balance
    FROM current_accounts
    JOIN latest_balance USING (account_id)
    GROUP BY customer_id
) USING (customer_id)
WHERE year_month = '2026-06'
