WITH days AS (
    SELECT account_id, security_id, trade_date, sum(units)::BIGINT AS net_units,
           (sum(net_units) OVER (PARTITION BY account_id, security_id ORDER BY trade_date))::BIGINT
               AS closing_units
    FROM valued_trades
    WHERE account_id IS NOT NULL AND security_id IS NOT NULL AND trade_date IS NOT NULL
      AND units IS NOT NULL AND quantity > 0
    GROUP BY account_id, security_id, trade_date
)
SELECT *, lead(trade_date) OVER in_order AS next_trade_date,
       closing_units < 0 AND lag(closing_units, 1, 0) OVER in_order >= 0 AS went_short
FROM days
WINDOW in_order AS (PARTITION BY account_id, security_id ORDER BY trade_date)
