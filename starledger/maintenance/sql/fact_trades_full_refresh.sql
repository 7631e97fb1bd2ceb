SELECT trade_id AS trade_bk,
       md5(a.account_id::VARCHAR) AS account_sk, md5(s.security_id::VARCHAR) AS security_sk,
       strftime(make_timestamp(t.trade_timestamp), '%Y%m%d')::INTEGER AS date_sk,
       trade_type, quantity, price, quantity * price AS gross_amount,
       make_timestamp(t.trade_timestamp) AS trade_timestamp
FROM current_trades t
LEFT JOIN accounts_next a ON a.account_id = t.account_id
LEFT JOIN securities_next s ON s.security_id = t.security_id
