WITH period AS (SELECT DATE '2025-10-01' AS first_day, DATE '2025-12-31' AS last_day),
inserted AS (
    SELECT t.* EXCLUDE (batch_no) FROM current_trades t
    SEMI JOIN period ON make_timestamp(trade_timestamp)::DATE BETWEEN first_day AND last_day
),
stored AS (
    SELECT *, true AS reloaded FROM inserted
    UNION ALL
    SELECT *, false FROM trades
    ANTI JOIN period ON make_timestamp(trade_timestamp)::DATE BETWEEN first_day AND last_day
    ANTI JOIN inserted USING (trade_id)
)
SELECT * REPLACE (make_timestamp(trade_timestamp) AS trade_timestamp) FROM stored
