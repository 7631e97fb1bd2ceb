WITH first_batch AS (
    SELECT * EXCLUDE (batch_no) FROM trades_delta
    WHERE batch_no = (SELECT min(batch_no) FROM trades_delta)
),
passing AS (
    SELECT * FROM first_batch
    WHERE trade_timestamp > (SELECT max(trade_timestamp) FROM trades)
       OR (SELECT max(trade_timestamp) FROM trades) IS NULL
),
loaded AS (FROM trades ANTI JOIN passing USING (trade_id) UNION ALL FROM passing),
period AS (SELECT DATE '2025-10-01' AS first_day, DATE '2025-12-31' AS last_day),
reloaded AS (
    FROM (FROM trades ANTI JOIN first_batch USING (trade_id) UNION ALL FROM first_batch)
    SEMI JOIN period ON make_timestamp(trade_timestamp)::DATE BETWEEN first_day AND last_day
),
backfilled AS (
    FROM loaded
    ANTI JOIN period ON make_timestamp(trade_timestamp)::DATE BETWEEN first_day AND last_day
    ANTI JOIN reloaded USING (trade_id)
    UNION ALL FROM reloaded
),
streamed AS (
    SELECT DISTINCT ON (trade_id) * EXCLUDE (batch_no) FROM trades_delta
    WHERE trade_id IS NOT NULL AND batch_no > (SELECT min(batch_no) FROM trades_delta)
    ORDER BY batch_no DESC, trade_timestamp DESC NULLS LAST, price DESC NULLS LAST,
             quantity DESC NULLS LAST, account_id DESC NULLS LAST, security_id DESC NULLS LAST,
             trade_type DESC NULLS LAST
),
stored AS (
    SELECT b.* FROM backfilled b
    LEFT JOIN accounts a ON a.account_id = b.account_id
    LEFT JOIN securities s ON s.security_id = b.security_id
    ANTI JOIN streamed USING (trade_id)
    UNION ALL FROM streamed
)
SELECT trade_id AS trade_bk, md5(a.id::VARCHAR) AS account_sk, md5(s.id::VARCHAR) AS security_sk,
       strftime(make_timestamp(t.trade_timestamp), '%Y%m%d')::INTEGER AS date_sk,
       trade_type, quantity, price, quantity * price AS gross_amount,
       make_timestamp(t.trade_timestamp) AS trade_timestamp
FROM stored t
LEFT JOIN (SELECT account_id AS id FROM accounts UNION SELECT account_id FROM accounts_next) a
       ON a.id = t.account_id
LEFT JOIN (SELECT security_id AS id FROM securities UNION SELECT security_id FROM securities_next) s
       ON s.id = t.security_id
