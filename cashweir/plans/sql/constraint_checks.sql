WITH rules(source_table, column_name, rule_name, longest, allowed) AS (
    SELECT 'bank_customers', unnest(['customer_id', 'full_name', 'region', 'segment', 'annual_income',
        'tenure_months', 'vulnerability_flag', 'data_classification']), 'not_null', NULL, NULL
    UNION ALL SELECT 'bank_accounts', unnest(['account_id', 'customer_id']), 'not_null', NULL, NULL
    UNION ALL SELECT 'bank_transactions',
        unnest(['transaction_id', 'account_id', 'transaction_date', 'amount', 'is_reversed']), 'not_null', NULL, NULL
    UNION ALL VALUES
        ('bank_customers', 'customer_id', 'max_length', 20, NULL),
        ('bank_customers', 'full_name', 'max_length', 100, NULL),
        ('bank_customers', 'region', 'max_length', 30, NULL),
        ('bank_customers', 'segment', 'max_length', 30, NULL),
        ('bank_customers', 'data_classification', 'max_length', 20, NULL),
        ('bank_accounts', 'account_id', 'max_length', 20, NULL),
        ('bank_accounts', 'account_type', 'max_length', 30, NULL),
        ('bank_accounts', 'status', 'max_length', 20, NULL),
        ('bank_transactions', 'transaction_id', 'max_length', 30, NULL),
        ('bank_transactions', 'category', 'max_length', 40, NULL),
        ('bank_transactions', 'channel', 'max_length', 30, NULL),
        ('bank_customers', 'data_classification', 'allowed_values', NULL, ['SYNTHETIC']),
        ('bank_customers', 'vulnerability_flag', 'allowed_values', NULL, ['0', '1']),
        ('bank_transactions', 'is_reversed', 'allowed_values', NULL, ['0', '1'])
), cells AS (
    SELECT 'bank_customers' AS source_table, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM bank_customers) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'bank_accounts', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM bank_accounts) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'bank_transactions', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM bank_transactions)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT source_table, column_name, rule_name,
    count(cells.source_table) AS checked_rows,
    count(cells.source_table) FILTER (
        CASE rule_name
            WHEN 'not_null' THEN cell IS NULL
            WHEN 'max_length' THEN length(cell) > longest
            ELSE NOT list_contains(allowed, cell)
        END
    ) AS failures
FROM rules
LEFT JOIN cells USING (source_table, column_name)
GROUP BY ALL
