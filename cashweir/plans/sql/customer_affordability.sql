-- The ratio is rounded in whole numbers, because DuckDB divides decimals as doubles.
-- uses: clean_customers, customer_postings
SELECT customer_id,
    coalesce(sum(money_in), 0)::DECIMAL(28, 2) AS annual_inflows,
    coalesce(sum(money_out), 0)::DECIMAL(28, 2) AS annual_outflows,
    ((((annual_outflows * 100)::HUGEINT * 100000 // (greatest(annual_inflows, 1) * 100)::HUGEINT + 5) // 10)
        ::DECIMAL(28, 0) * 0.0001)::DECIMAL(24, 4) AS affordability_ratio,
    (annual_inflows - annual_outflows) / nullif(annual_inflows, 0) AS savings_rate
FROM clean_customers
LEFT JOIN customer_postings USING (customer_id)
GROUP BY customer_id
