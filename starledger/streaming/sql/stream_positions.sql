SELECT account_id, security_id, count(*) AS trade_count, sum(units)::BIGINT AS net_units
FROM (SELECT DISTINCT * FROM valued_trades)
WHERE account_id IS NOT NULL AND security_id IS NOT NULL AND units IS NOT NULL AND quantity > 0
GROUP BY account_id, security_id
