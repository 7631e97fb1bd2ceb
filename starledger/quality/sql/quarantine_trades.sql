WITH checked AS (
    SELECT t.*, concat_ws(',',
        if(trade_id IS NULL, 'missing_id', NULL),
        if(count(trade_id) OVER (PARTITION BY trade_id) > 1, 'repeated_id', NULL),
        if(a.account_id IS NULL, 'unknown_account', NULL),
        if(s.security_id IS NULL, 'unknown_security', NULL),
        if(year(make_timestamp(trade_timestamp)) BETWEEN 2020 AND 2027, NULL, 'bad_date'),
        if(trade_type NOT IN ('BUY', 'SELL'), 'bad_type', NULL),
        if(make_timestamp(trade_timestamp)::DATE < opened_date, 'before_opened', NULL)) AS reasons
    FROM trades t
    LEFT JOIN unique_accounts a ON a.account_id = t.account_id
    LEFT JOIN unique_securities s ON s.security_id = t.security_id
)
SELECT * FROM checked WHERE reasons <> ''
