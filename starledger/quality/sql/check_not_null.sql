SELECT 'fact_trades' AS model, column_name, trade_bk, trade_timestamp, NULL::VARCHAR AS detail
FROM (
    SELECT *, unnest(['trade_bk', 'account_sk', 'security_sk', 'date_sk']) AS column_name,
           unnest([trade_bk::VARCHAR, account_sk, security_sk, date_sk::VARCHAR]) AS cell
    FROM fact_trades
)
WHERE cell IS NULL
UNION ALL
SELECT 'dim_security', 'security_bk', NULL, NULL, security_name
FROM securities WHERE security_id IS NULL
UNION ALL
SELECT 'dim_customer', 'customer_bk', NULL, NULL, email
FROM customer_history WHERE customer_id IS NULL
