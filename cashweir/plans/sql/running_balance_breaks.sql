-- uses: current_accounts, clean_transactions
WITH stretches AS (
    SELECT t.*,
        count(balance_after) OVER earlier AS stretch,
        coalesce(last_value(balance_after IGNORE NULLS) OVER earlier, opening_balance) AS starting_balance
    FROM clean_transactions t
    JOIN current_accounts a ON a.account_id = t.account_id
    WINDOW earlier AS (
        PARTITION BY t.account_id ORDER BY transaction_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
), expectations AS (
    SELECT transaction_id, account_id, balance_after,
        (starting_balance + coalesce(sum(if(is_reversed = 0, amount, 0)) OVER (PARTITION BY account_id, stretch), 0))
            ::DECIMAL(28, 2) AS expected_balance
    FROM stretches
)
SELECT *, (balance_after - expected_balance)::DECIMAL(28, 2) AS gap
FROM expectations
WHERE abs(gap) > 0.01
