SELECT 'account_sk' AS column_name, trade_bk, account_sk AS from_field
FROM fact_trades ANTI JOIN accounts_next ON account_sk = md5(account_id::VARCHAR)
WHERE account_sk IS NOT NULL
UNION ALL
SELECT 'security_sk', trade_bk, security_sk
FROM fact_trades ANTI JOIN securities_next ON security_sk = md5(security_id::VARCHAR)
WHERE security_sk IS NOT NULL
UNION ALL
SELECT 'date_sk', trade_bk, date_sk::VARCHAR
FROM fact_trades WHERE date_sk NOT BETWEEN 20200101 AND 20271231
