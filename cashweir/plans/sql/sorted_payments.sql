-- uses: customer_postings
SELECT segment, category, list(money_out ORDER BY money_out) AS payments
FROM customer_postings
WHERE amount < 0 AND is_reversed = 0
GROUP BY ALL
