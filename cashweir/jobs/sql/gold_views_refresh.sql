-- uses: customer_monthly_cashflow, customer_risk_ranking, executive_risk_summary, balance_reconciliation
WITH totals(view_name, row_count, control) AS (
    SELECT 'customer_monthly_cashflow', count(*), sum(net_cashflow) FROM customer_monthly_cashflow
    UNION ALL SELECT 'customer_risk_ranking', count(*), sum(risk_score)::DECIMAL(38, 2) FROM customer_risk_ranking
    UNION ALL SELECT 'executive_risk_summary', count(*), sum(exposure) FROM executive_risk_summary
    UNION ALL SELECT 'balance_reconciliation', count(*), sum(difference) FROM balance_reconciliation
)
SELECT view_name, row_count, coalesce(control, 0)::DECIMAL(28, 2) AS control_total
FROM totals
