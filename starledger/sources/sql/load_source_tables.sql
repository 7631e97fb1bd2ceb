SELECT 'customers' AS table_name, count(*) AS row_count,
       min(joined_date) AS first_date, max(joined_date) AS last_date
FROM customers
UNION ALL
SELECT 'customer_history', count(*), min(valid_from), max(valid_from) FROM customer_history
UNION ALL
SELECT 'accounts', count(*), min(opened_date), max(opened_date) FROM accounts
UNION ALL
SELECT 'securities', count(*), NULL, NULL FROM securities
UNION ALL
SELECT 'trades', count(*), min(trade_date), max(trade_date) FROM stg_trades
