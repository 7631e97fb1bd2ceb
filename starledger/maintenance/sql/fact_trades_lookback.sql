-- A correction can lower the mark, so the loads are replayed one after another.
WITH RECURSIVE batches AS (
    SELECT dense_rank() OVER (ORDER BY batch_no) AS step, * EXCLUDE (batch_no) FROM trades_delta
),
stored AS (
    SELECT 0::BIGINT AS step, true AS is_row, * FROM trades
    UNION ALL SELECT 0, false, NULL, NULL, NULL, NULL, NULL, NULL, NULL
    UNION ALL (
        WITH state AS (SELECT max(step) + 1 AS step, max(trade_timestamp) AS mark FROM stored),
        passing AS (
            SELECT batches.* FROM batches JOIN state USING (step)
            WHERE mark IS NULL OR trade_timestamp > mark - 168 * 3600000000
        )
        SELECT step, true, * EXCLUDE (step) FROM passing
        UNION ALL
        SELECT * REPLACE (step + 1 AS step) FROM stored ANTI JOIN passing USING (trade_id)
        WHERE step < (SELECT max(step) FROM batches)
    )
)
SELECT trade_id AS trade_bk, account_sk, security_sk,
       strftime(make_timestamp(t.trade_timestamp), '%Y%m%d')::INTEGER AS date_sk,
       trade_type, quantity, price, quantity * price AS gross_amount,
       make_timestamp(t.trade_timestamp) AS trade_timestamp
FROM stored t
LEFT JOIN dim_account ON account_bk = account_id
LEFT JOIN dim_security ON security_bk = security_id
WHERE is_row AND step = (SELECT max(step) FROM stored)
