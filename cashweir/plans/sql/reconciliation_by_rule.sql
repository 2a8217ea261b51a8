-- Each account with a snapshot, reconciled once with and once without its reversed postings.
-- uses: current_accounts, account_movement, latest_balance
SELECT counts_reversed, account_id, opening_balance,
    if(counts_reversed, gross_movement, valid_movement) AS net_movement,
    (opening_balance + net_movement)::DECIMAL(28, 2) AS calculated_closing_balance,
    closing_balance AS reported_closing_balance,
    (calculated_closing_balance - closing_balance)::DECIMAL(28, 2) AS difference,
    if(difference BETWEEN -0.01 AND 0.01, 'PASS', 'FAIL') AS status
FROM (SELECT account_id, opening_balance, unnest([true, false]) AS counts_reversed FROM current_accounts)
JOIN account_movement USING (account_id)
JOIN latest_balance USING (account_id)
WHERE snapshot_count > 0
