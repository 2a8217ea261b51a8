-- uses: customer_risk_ranking
SELECT
    (row_number() OVER (ORDER BY risk_score DESC, outstanding_balance DESC NULLS LAST, customer_id))::INT
        AS list_position,
    *
FROM customer_risk_ranking
WHERE top_5pct_flag = 1
QUALIFY list_position <= 50
