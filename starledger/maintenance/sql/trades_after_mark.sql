SELECT d.* EXCLUDE (trade_timestamp), quantity * price AS gross_amount,
       make_timestamp(d.trade_timestamp) AS trade_timestamp,
       make_timestamp(d.trade_timestamp)::DATE AS trade_date, make_timestamp(latest) AS mark
FROM trades_delta d
JOIN (SELECT max(trade_timestamp) AS latest FROM trades)
  ON latest IS NULL OR d.trade_timestamp > latest
