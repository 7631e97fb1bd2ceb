WITH cells AS (
    SELECT 'accounts' AS table_name, is_next, account_id AS business_key,
           unnest(['customer_id', 'account_type', 'account_status', 'opened_date']) AS column_name,
           unnest([customer_id::VARCHAR, account_type, account_status, opened_date::VARCHAR])
               AS cell
    FROM (SELECT false AS is_next, * FROM accounts UNION SELECT true, * FROM accounts_next)
    UNION ALL
    SELECT 'securities', is_next, security_id,
           unnest(['ticker', 'security_name', 'asset_class', 'sector', 'currency']),
           unnest([ticker, security_name, asset_class, sector, currency])
    FROM (SELECT false AS is_next, * FROM securities UNION SELECT true, * FROM securities_next)
    WHERE security_id IS NOT NULL
),
compared AS (
    SELECT table_name, business_key, column_name,
           CASE WHEN bool_and(is_next) THEN 'added'
                WHEN bool_or(is_next) THEN 'changed'
                ELSE 'removed' END AS change_type,
           max(cell) FILTER (NOT is_next) AS old_value, max(cell) FILTER (is_next) AS new_value
    FROM cells GROUP BY table_name, business_key, column_name
)
SELECT * FROM compared WHERE change_type = 'changed' AND old_value IS DISTINCT FROM new_value
UNION
SELECT table_name, business_key, NULL, change_type, NULL, NULL
FROM compared WHERE change_type <> 'changed'
