-- uses: balance_reconciliation, latest_balance, account_movement, clean_transactions
WITH failures AS (
    SELECT account_id, snapshot_date, difference,
        (
            SELECT coalesce(sum(amount), 0)::DECIMAL(28, 2)
            FROM clean_transactions t
            WHERE t.account_id = r.account_id AND is_reversed = 0 AND transaction_date > snapshot_date
        ) AS later_movement,
        excluded_movement
    FROM balance_reconciliation r
    JOIN latest_balance USING (account_id)
    JOIN account_movement USING (account_id)
    WHERE status = 'FAIL'
)
SELECT account_id,
    CASE WHEN difference IS NULL THEN 'missing_balance'
        WHEN difference - later_movement BETWEEN -0.01 AND 0.01 THEN 'postings_after_snapshot'
        WHEN difference + excluded_movement BETWEEN -0.01 AND 0.01 THEN 'reversals_not_applied'
        ELSE 'unexplained' END AS cause,
    * EXCLUDE (account_id)
FROM failures
