-- uses: current_accounts, clean_transactions
SELECT account_id,
    count(transaction_id) AS posting_count,
    count(transaction_id) FILTER (is_reversed IS DISTINCT FROM 0) AS excluded_count,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS gross_movement,
    coalesce(sum(amount) FILTER (is_reversed = 0), 0)::DECIMAL(28, 2) AS valid_movement,
    coalesce(sum(amount) FILTER (is_reversed IS DISTINCT FROM 0), 0)::DECIMAL(28, 2) AS excluded_movement
FROM current_accounts
LEFT JOIN clean_transactions USING (account_id)
GROUP BY account_id
