SELECT 'customers' AS table_name, count(*) AS row_count FROM customers
UNION ALL SELECT 'customer_history', count(*) FROM customer_history
UNION ALL SELECT 'accounts', count(*) FROM accounts
UNION ALL SELECT 'securities', count(*) FROM securities
UNION ALL SELECT 'trades', count(*) FROM trades
