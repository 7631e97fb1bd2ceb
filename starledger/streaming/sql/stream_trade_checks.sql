WITH arrived AS (
    SELECT *, make_timestamp(trade_timestamp)::DATE AS trade_date,
           count(*) OVER (PARTITION BY batch_no, trade_id) AS sightings
    FROM trades_delta
)
SELECT batch_no, count(*) AS row_count,
       count(*) FILTER (trade_id IS NULL) AS missing_id,
       count(*) FILTER (a.account_id IS NULL) AS unknown_account,
       count(*) FILTER (s.security_id IS NULL) AS unknown_security,
       count(*) - count(*) FILTER (year(trade_date) BETWEEN 2020 AND 2027) AS bad_date,
       count(*) FILTER (trade_type NOT IN ('BUY', 'SELL')) AS bad_type,
       count(*) FILTER (trade_date < opened_date) AS before_opened,
       count(DISTINCT trade_id) FILTER (sightings > 1) AS repeated_ids
FROM arrived t
LEFT JOIN (SELECT DISTINCT * FROM accounts_next) a ON a.account_id = t.account_id
LEFT JOIN (SELECT DISTINCT * FROM securities_next) s ON s.security_id = t.security_id
GROUP BY batch_no
