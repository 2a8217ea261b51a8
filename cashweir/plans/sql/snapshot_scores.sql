-- The score of every raw loan snapshot of the reporting year that can be scored.
-- uses: clean_customers, customer_postings
WITH flows AS (
    SELECT customer_id, date_trunc('month', transaction_date) AS month,
        sum(money_in) AS money_in, sum(money_out) AS money_out
    FROM customer_postings
    GROUP BY ALL
)
SELECT s.row_id,
    coalesce(sum(money_out), 0) / greatest(sum(money_in), 1) AS affordability_ratio,
    round(greatest(least(
        42 * utilisation_ratio::DOUBLE
        + 25 * least(days_past_due / 90, 1)
        + 18 * least(missed_payments_12m / 4, 1)
        + 10 * least(affordability_ratio / 1.1, 1)
        + 5 * vulnerability_flag::DOUBLE,
    100), 0)::DECIMAL(9, 6), 1)::DECIMAL(5, 1) AS risk_score
FROM loan_snapshots s
JOIN clean_customers c ON c.customer_id = s.customer_id
LEFT JOIN flows ON flows.customer_id = s.customer_id AND date_diff('month', month, snapshot_date) BETWEEN 0 AND 11
WHERE snapshot_date BETWEEN DATE '2025-07-01' AND DATE '2026-06-30'
    AND COLUMNS(['utilisation_ratio', 'days_past_due', 'missed_payments_12m', 'vulnerability_flag']) IS NOT NULL
GROUP BY s.row_id, utilisation_ratio, days_past_due, missed_payments_12m, vulnerability_flag
