SELECT trade_id AS trade_bk, account_sk, security_sk,
       strftime(make_timestamp(t.trade_timestamp), '%Y%m%d')::INTEGER AS date_sk,
       trade_type, quantity, price, quantity * price AS gross_amount,
       make_timestamp(t.trade_timestamp) AS trade_timestamp
FROM loaded_trades t
LEFT JOIN dim_account ON account_bk = account_id
LEFT JOIN dim_security ON security_bk = security_id
