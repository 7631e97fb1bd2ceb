SELECT model, business_key, md5(business_key::VARCHAR) AS surrogate_key, count(*) AS trade_count,
       min(trade_date) AS first_trade_date, max(trade_date) AS last_trade_date
FROM (
    SELECT 'dim_account' AS model, account_id AS business_key, trade_date
    FROM stg_trades ANTI JOIN accounts USING (account_id)
    UNION ALL
    SELECT 'dim_security', security_id, trade_date
    FROM stg_trades ANTI JOIN securities USING (security_id)
)
WHERE business_key IS NOT NULL
GROUP BY model, business_key
