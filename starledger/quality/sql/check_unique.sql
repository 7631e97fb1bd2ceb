SELECT *, count(*) AS n_records
FROM (
    SELECT 'dim_account' AS model, 'account_sk' AS column_name, account_sk AS unique_field
    FROM dim_account
    UNION ALL SELECT 'dim_security', 'security_sk', security_sk FROM dim_security
    UNION ALL SELECT 'dim_customer', 'customer_sk', customer_sk FROM dim_customer
    UNION ALL SELECT 'dim_date', 'date_sk', date_sk::VARCHAR FROM dim_date
    UNION ALL SELECT 'fact_trades', 'trade_bk', trade_bk::VARCHAR FROM fact_trades
)
WHERE unique_field IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
