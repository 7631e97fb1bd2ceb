SELECT account_id, security_id,
       sum(greatest(units, 0))::BIGINT AS units_bought,
       sum(greatest(-units, 0))::BIGINT AS units_sold,
       sum(units)::BIGINT AS net_units, count(*) AS trade_count, max(trade_timestamp) AS last_trade
FROM valued_trades
WHERE account_id IS NOT NULL AND security_id IS NOT NULL AND units IS NOT NULL AND quantity > 0
GROUP BY account_id, security_id
