WITH paused AS (
    SELECT *, epoch_us(trade_timestamp) - lag(epoch_us(trade_timestamp)) OVER (
                  PARTITION BY account_id ORDER BY trade_timestamp) AS pause_micros
    FROM stg_trades WHERE account_id IS NOT NULL AND trade_timestamp IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (pause_micros > 30 * 60000000) OVER (
                  PARTITION BY account_id ORDER BY trade_timestamp) AS session_no
    FROM paused
)
SELECT account_id, min(trade_timestamp) AS session_start, max(trade_timestamp) AS session_end,
       count(*) AS trade_count, count(*) FILTER (trade_type = 'SELL') AS sell_count
FROM numbered GROUP BY account_id, session_no
