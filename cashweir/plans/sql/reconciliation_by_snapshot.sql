-- uses: current_accounts, current_balances, clean_transactions
WITH checked AS (
    SELECT s.account_id, s.snapshot_date,
        (a.opening_balance + coalesce(sum(t.amount), 0))::DECIMAL(28, 2) AS calculated_closing_balance,
        s.closing_balance AS reported_closing_balance,
        (calculated_closing_balance - s.closing_balance)::DECIMAL(28, 2) AS difference,
        if(difference BETWEEN -0.01 AND 0.01, 'PASS', 'FAIL') AS status
    FROM current_balances s
    JOIN current_accounts a ON a.account_id = s.account_id
    LEFT JOIN clean_transactions t
        ON t.account_id = s.account_id AND t.is_reversed = 0 AND t.transaction_date <= s.snapshot_date
    WHERE s.snapshot_date IS NOT NULL
    GROUP BY s.account_id, s.snapshot_date, s.closing_balance, a.opening_balance
)
SELECT *,
    status = 'FAIL' AND snapshot_date = min(snapshot_date) OVER (PARTITION BY account_id, status) AS first_failure
FROM checked
