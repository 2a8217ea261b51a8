-- uses: default_outcomes, clean_customers
WITH members AS (
    SELECT defaulted, (risk_score >= 60)::INT AS flagged,
        unnest(['region', 'segment', 'vulnerability_flag']) AS attribute_name,
        unnest([region, segment, vulnerability_flag::VARCHAR]) AS attribute_value
    FROM default_outcomes
    JOIN clean_customers USING (customer_id)
)
SELECT attribute_name, attribute_value,
    count(*) AS cases,
    avg(flagged) AS flag_rate,
    avg(defaulted) AS default_rate,
    avg(flagged) FILTER (defaulted = 1) AS true_positive_rate,
    avg(flagged) FILTER (defaulted = 0) AS false_positive_rate,
    flag_rate / (SELECT nullif(avg(flagged), 0) FROM members) AS flag_rate_ratio
FROM members
GROUP BY attribute_name, attribute_value
