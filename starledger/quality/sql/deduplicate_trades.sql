SELECT DISTINCT ON (trade_id) t.*,
       count(*) OVER (PARTITION BY trade_id) AS row_count,
       count(DISTINCT t) OVER (PARTITION BY trade_id) AS variant_count
FROM trades t
WHERE trade_id IS NOT NULL
ORDER BY trade_timestamp DESC NULLS LAST, price DESC NULLS LAST, quantity DESC NULLS LAST,
         account_id DESC NULLS LAST, security_id DESC NULLS LAST, trade_type DESC NULLS LAST
