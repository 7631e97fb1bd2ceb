SELECT 'stg_customers' AS model, 'view' AS stored_as, count(*) AS row_count,
       count(DISTINCT customer_id) AS distinct_keys
FROM customers
UNION ALL
SELECT 'stg_customer_history', 'view', count(*), count(DISTINCT customer_history_id)
FROM customer_history
UNION ALL SELECT 'stg_accounts', 'view', count(*), count(DISTINCT account_id) FROM accounts
UNION ALL SELECT 'stg_securities', 'view', count(*), count(DISTINCT security_id) FROM securities
UNION ALL SELECT 'stg_trades', 'view', count(*), count(DISTINCT trade_id) FROM trades
UNION ALL SELECT 'dim_account', 'table', count(*), count(DISTINCT account_sk) FROM dim_account
UNION ALL SELECT 'dim_security', 'table', count(*), count(DISTINCT security_sk) FROM dim_security
UNION ALL SELECT 'dim_customer', 'table', count(*), count(DISTINCT customer_sk) FROM dim_customer
UNION ALL SELECT 'dim_date', 'table', count(*), count(DISTINCT date_sk) FROM dim_date
UNION ALL SELECT 'fact_trades', 'incremental', count(*), count(DISTINCT trade_bk) FROM fact_trades
