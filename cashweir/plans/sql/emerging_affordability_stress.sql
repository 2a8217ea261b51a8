-- uses: customer_postings, current_loans
WITH quarters AS (
    SELECT customer_id, region, segment,
        greatest(sum(money_in) FILTER (year_month BETWEEN '2026-01' AND '2026-03'), 1) AS prior_in,
        coalesce(sum(money_out) FILTER (year_month BETWEEN '2026-01' AND '2026-03'), 0) AS prior_out,
        greatest(sum(money_in) FILTER (year_month BETWEEN '2026-04' AND '2026-06'), 1) AS recent_in,
        coalesce(sum(money_out) FILTER (year_month BETWEEN '2026-04' AND '2026-06'), 0) AS recent_out
    FROM customer_postings
    GROUP BY ALL
)
SELECT customer_id, region, segment,
    prior_out / prior_in AS prior_ratio,
    recent_out / recent_in AS recent_ratio,
    coalesce(sum(outstanding_balance), 0)::DECIMAL(28, 2) AS exposure
FROM quarters
JOIN current_loans USING (customer_id)
WHERE 10 * recent_out > 11 * recent_in AND 10 * prior_out <= 11 * prior_in
GROUP BY ALL
HAVING count(*) FILTER (days_past_due >= 30) = 0
