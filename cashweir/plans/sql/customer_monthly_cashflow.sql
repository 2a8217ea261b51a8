-- uses: customer_postings
SELECT customer_id,
    year_month[:4]::INT AS calendar_year,
    year_month[6:]::INT AS month_number,
    year_month,
    sum(money_in)::DECIMAL(28, 2) AS inflows,
    sum(money_out)::DECIMAL(28, 2) AS outflows,
    sum(amount)::DECIMAL(28, 2) AS net_cashflow,
    sum(sum(amount)) OVER (by_month ROWS 2 PRECEDING)
        / count(*) OVER (by_month ROWS 2 PRECEDING) AS rolling_3m_avg_net,
    sum(sum(money_out)) OVER (by_month ROWS 5 PRECEDING)
        / count(*) OVER (by_month ROWS 5 PRECEDING) AS rolling_6m_avg_outflows
FROM customer_postings
WHERE in_year AND is_reversed = 0 AND amount IS NOT NULL
GROUP BY customer_id, year_month
WINDOW by_month AS (PARTITION BY customer_id ORDER BY year_month)
