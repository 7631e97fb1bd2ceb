SELECT trade_id AS trade_bk, trade_date, a.customer_id AS customer_bk,
       md5(v.customer_id || '-' || valid_from) AS customer_sk, valid_from, city, postcode
FROM stg_trades
LEFT JOIN unique_accounts a USING (account_id)
ASOF LEFT JOIN daily_versions v ON v.customer_id = a.customer_id AND trade_date >= valid_from
