SELECT batch_no, trade_id, make_timestamp(t.trade_timestamp) AS trade_timestamp,
       mark - t.trade_timestamp AS lag_micros,
       CASE WHEN t.trade_timestamp IS NULL THEN 'no_time'
            WHEN t.trade_timestamp = mark THEN 'at_mark'
            ELSE 'late' END AS reason,
       CASE WHEN EXISTS (
                FROM delivered_trades e
                WHERE coalesce(e.batch_no < t.batch_no, true)
                  AND e.trade_id IS NOT DISTINCT FROM t.trade_id
                  AND e.account_id IS NOT DISTINCT FROM t.account_id
                  AND e.security_id IS NOT DISTINCT FROM t.security_id
                  AND e.trade_type IS NOT DISTINCT FROM t.trade_type
                  AND e.quantity IS NOT DISTINCT FROM t.quantity
                  AND e.price IS NOT DISTINCT FROM t.price
                  AND e.trade_timestamp IS NOT DISTINCT FROM t.trade_timestamp) THEN 'resent'
            WHEN EXISTS (
                FROM delivered_trades e
                WHERE coalesce(e.batch_no < t.batch_no, true)
                  AND e.trade_id = t.trade_id) THEN 'correction'
            ELSE 'new' END AS kind
FROM marked_trades t
WHERE NOT passes
