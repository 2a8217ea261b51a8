-- uses: risk_measures_by_slicer, clean_transactions, rolling_3m_cashflow, gross_reconciliation
SELECT risk.* EXCLUDE (by_region, by_segment, region, segment), cash.*,
    (SELECT count(*) FROM rolling_3m_cashflow WHERE year_month = '2026-06' AND improving) AS customers_improving,
    failures AS reconciliation_failures,
    if(failures = 0, 'PASS', 'REVIEW') AS model_status
FROM risk_measures_by_slicer risk, (
    SELECT
        coalesce(sum(amount), 0)::DECIMAL(28, 2) AS net_cashflow,
        coalesce(sum(greatest(amount, 0)), 0)::DECIMAL(28, 2) AS inflows,
        coalesce(sum(greatest(-amount, 0)), 0)::DECIMAL(28, 2) AS outflows,
        net_cashflow / nullif(inflows, 0) AS savings_rate,
        coalesce(sum(amount) FILTER (transaction_date BETWEEN DATE '2026-04-01' AND DATE '2026-06-30'), 0)
            ::DECIMAL(28, 2) AS rolling_3m_net_cashflow
    FROM clean_transactions
) cash, (SELECT count(*) AS failures FROM gross_reconciliation WHERE status = 'FAIL')
WHERE NOT by_region AND NOT by_segment
