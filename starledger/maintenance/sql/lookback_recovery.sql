WITH skipped AS (
    SELECT mark - trade_timestamp AS lag_micros,
           batch_no > min(coalesce(batch_no, -1e10)) OVER (
               PARTITION BY trade_id, account_id, security_id, trade_type, quantity, price,
                            trade_timestamp) AS is_resent
    FROM marked_trades
    QUALIFY NOT passes
)
SELECT lookback_hours,
       count(*) FILTER (NOT is_resent AND lag_micros < lookback_hours * 3600000000)
           AS recovered_rows,
       count(*) FILTER (NOT is_resent) - recovered_rows AS still_lost_rows,
       count(*) FILTER (is_resent AND lag_micros < lookback_hours * 3600000000) AS resent_rows
FROM (SELECT unnest([1, 24, 72, 168, 720, 8760]) AS lookback_hours)
LEFT JOIN skipped ON true
GROUP BY lookback_hours
