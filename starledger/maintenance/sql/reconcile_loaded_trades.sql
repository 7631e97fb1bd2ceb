WITH at_source AS (SELECT * EXCLUDE (batch_no) FROM current_trades),
loaded AS (SELECT * EXCLUDE (batch_no) FROM loaded_trades)
SELECT date_trunc('month', make_timestamp(trade_timestamp))::DATE AS month_start,
       count(*) FILTER (side = 'source') AS source_rows,
       count(*) FILTER (side = 'loaded') AS loaded_rows,
       count(*) FILTER (side = 'missing') AS missing_rows,
       count(*) FILTER (side = 'stale') AS stale_rows,
       bool_and(side IN ('source', 'loaded')) AS in_step
FROM (
    SELECT 'source' AS side, * FROM at_source
    UNION ALL SELECT 'loaded', * FROM loaded
    UNION ALL SELECT 'missing', * FROM (FROM at_source EXCEPT ALL FROM loaded)
    UNION ALL SELECT 'stale', * FROM (FROM loaded EXCEPT ALL FROM at_source)
)
GROUP BY month_start
