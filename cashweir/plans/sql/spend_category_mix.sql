-- uses: customer_postings
SELECT customer_id, category,
    count(*) AS payment_count,
    sum(money_out)::DECIMAL(28, 2) AS outflows,
    outflows / sum(outflows) OVER (PARTITION BY customer_id) AS spend_share,
    (row_number() OVER (PARTITION BY customer_id ORDER BY outflows DESC, category))::INT AS spend_rank
FROM customer_postings
WHERE in_year AND amount < 0
GROUP BY customer_id, category
