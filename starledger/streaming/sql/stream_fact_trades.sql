WITH winners AS (
    SELECT DISTINCT ON (trade_id) * FROM delivered_trades WHERE trade_id IS NOT NULL
    ORDER BY batch_no DESC NULLS LAST, trade_timestamp DESC NULLS LAST, price DESC NULLS LAST,
             quantity DESC NULLS LAST, account_id DESC NULLS LAST, security_id DESC NULLS LAST,
             trade_type DESC NULLS LAST
)
SELECT trade_id AS trade_bk,
       md5(a.account_id::VARCHAR) AS account_sk, md5(s.security_id::VARCHAR) AS security_sk,
       strftime(make_timestamp(t.trade_timestamp), '%Y%m%d')::INTEGER AS date_sk,
       trade_type, quantity, price, quantity * price AS gross_amount,
       make_timestamp(t.trade_timestamp) AS trade_timestamp
FROM winners t
LEFT JOIN unique_accounts a ON a.account_id = t.account_id
LEFT JOIN unique_securities s ON s.security_id = t.security_id
