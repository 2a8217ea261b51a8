-- uses: clean_transactions, orphan_accounts, balance_reconciliation, customer_risk_ranking
WITH gates(check_name, failures) AS (
    SELECT 'duplicate_transaction_ids', count(*) - count(DISTINCT transaction_id) FROM clean_transactions
    UNION ALL SELECT 'orphan_accounts', count(*) FROM orphan_accounts
    UNION ALL SELECT 'failed_reconciliations', count(*) FROM balance_reconciliation WHERE status = 'FAIL'
    UNION ALL
    SELECT 'scores_outside_band', count(*)
    FROM customer_risk_ranking r
    ANTI JOIN risk_bands b ON b.risk_band = r.risk_band AND risk_score BETWEEN minimum_score AND maximum_score
)
SELECT *, if(failures = 0, 'PASS', 'FAIL') AS status, max(failures) OVER () = 0 AS released
FROM gates
