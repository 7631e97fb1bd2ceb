SELECT date_trunc('month', trade_date)::DATE AS month_start, sector, currency,
       sum(if(trade_type = 'BUY', exact_value, 0))::DECIMAL(28, 2) AS bought,
       sum(if(trade_type = 'SELL', exact_value, 0))::DECIMAL(28, 2) AS sold,
       (bought - sold)::DECIMAL(28, 2) AS net_flow,
       (sum(net_flow) OVER (PARTITION BY sector, currency ORDER BY month_start))::DECIMAL(28, 2)
           AS cumulative_flow
FROM calendar_trades JOIN unique_securities USING (security_id)
WHERE trade_type IN ('BUY', 'SELL') AND quantity > 0 AND price > 0
GROUP BY month_start, sector, currency
