-- The AUC is the Mann-Whitney statistic, from the defaults' mid-ranks.
-- uses: default_outcomes
WITH ranked AS (
    SELECT year_month, defaulted,
        (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank,
        sum(defaulted) OVER by_score / nullif(sum(defaulted) OVER whole_month, 0) AS default_share,
        sum(1 - defaulted) OVER by_score / nullif(sum(1 - defaulted) OVER whole_month, 0) AS other_share
    FROM default_outcomes
    WINDOW whole_month AS (PARTITION BY year_month), by_score AS (PARTITION BY year_month ORDER BY risk_score)
)
SELECT year_month,
    count(*) AS cases,
    sum(defaulted)::BIGINT AS default_count,
    (sum(mid_rank * defaulted) - default_count * (default_count + 1) / 2)
        / nullif(default_count * (cases - default_count), 0) AS auc,
    2 * auc - 1 AS gini,
    max(abs(default_share - other_share)) AS ks
FROM ranked
GROUP BY year_month
