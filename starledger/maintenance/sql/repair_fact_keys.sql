WITH keyed AS (
    SELECT trade_id AS trade_bk, trade_timestamp,
           md5(coalesce(a.account_id, an.account_id)::VARCHAR) AS account_sk,
           md5(coalesce(s.security_id, sn.security_id)::VARCHAR) AS security_sk,
           (a.account_id IS NULL AND an.account_id IS NOT NULL)::INTEGER
               + (s.security_id IS NULL AND sn.security_id IS NOT NULL)::INTEGER AS keys_filled
    FROM stg_trades t
    LEFT JOIN unique_accounts a ON a.account_id = t.account_id
    LEFT JOIN unique_securities s ON s.security_id = t.security_id
    LEFT JOIN (SELECT DISTINCT * FROM accounts_next) an ON an.account_id = t.account_id
    LEFT JOIN (SELECT DISTINCT * FROM securities_next) sn ON sn.security_id = t.security_id
    WHERE a.account_id IS NULL OR s.security_id IS NULL
)
SELECT *, account_sk IS NOT NULL AND security_sk IS NOT NULL AS resolved FROM keyed
