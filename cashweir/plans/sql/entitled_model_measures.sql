-- uses: entitled_executive_cards, user_grants, customer_risk_profile, customer_postings, gross_reconciliation
-- uses: reporting_months
WITH months AS (
    FROM reporting_months UNION ALL SELECT NULL, DATE '2026-06-01'
), of_loans AS (
    SELECT user_principal, sum(risk_score) / count(*) AS average_risk_score,
        sum(outstanding_balance) FILTER (top_5pct_flag = 1) AS at_the_top,
        count(DISTINCT customer_id) FILTER (risk_score >= 60 AND vulnerability_flag = 1) AS vulnerable
    FROM user_grants JOIN customer_risk_profile USING (region)
    GROUP BY user_principal
), per_customer AS (
    SELECT user_principal AS viewer, m.year_month AS selected, customer_id,
        sum(money_in) FILTER (m.year_month IS NULL OR p.year_month = m.year_month) AS received,
        sum(money_out) FILTER (m.year_month IS NULL OR p.year_month = m.year_month) AS paid,
        sum(amount) FILTER (in_year AND date_diff('month', date_trunc('month', transaction_date), month) BETWEEN 0 AND 2)
            AS rolling
    FROM user_grants JOIN customer_postings p USING (region), months m
    GROUP BY ALL
), of_postings AS (
    SELECT viewer, selected, sum(received) AS money_in, sum(paid) AS money_out, sum(rolling) AS rolled,
        count(*) FILTER (rolling > 0) AS improving
    FROM per_customer
    GROUP BY ALL
)
SELECT user_principal, year_month, total_customers, total_exposure, high_risk_customers, high_risk_rate,
    exposure_30plus_dpd, exposure_30plus_dpd_pct, average_risk_score,
    coalesce(at_the_top, 0)::DECIMAL(28, 2) AS top_5pct_exposure,
    coalesce(vulnerable, 0) AS vulnerable_high_risk_customers,
    coalesce(money_in - money_out, 0)::DECIMAL(28, 2) AS net_cashflow,
    coalesce(money_in, 0)::DECIMAL(28, 2) AS inflows,
    coalesce(money_out, 0)::DECIMAL(28, 2) AS outflows,
    net_cashflow / nullif(inflows, 0) AS savings_rate,
    coalesce(rolled, 0)::DECIMAL(28, 2) AS rolling_3m_net_cashflow,
    coalesce(improving, 0) AS customers_improving,
    failures AS reconciliation_failures,
    if(failures = 0, 'PASS', 'REVIEW') AS model_status
FROM (FROM entitled_executive_cards, months, (SELECT count(*) AS failures FROM gross_reconciliation WHERE status = 'FAIL'))
LEFT JOIN of_loans USING (user_principal)
LEFT JOIN of_postings ON viewer = user_principal AND selected IS NOT DISTINCT FROM year_month
