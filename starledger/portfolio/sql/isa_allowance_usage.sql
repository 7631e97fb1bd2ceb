WITH invested AS (
    SELECT account_id, sign(units) * exact_value AS spent,
           (year(trade_date) - (strftime(trade_date, '%m%d') < '0406')::INTEGER)::INTEGER
               AS tax_year,
           sum(spent) OVER (PARTITION BY account_id ORDER BY trade_date) AS at_end_of_day
    FROM priced_movements
    JOIN unique_accounts USING (account_id)
    JOIN unique_securities USING (security_id)
    WHERE account_type = 'ISA' AND currency = 'GBP'
),
years AS (
    SELECT account_id, tax_year, sum(spent)::DECIMAL(28, 2) AS net_purchases,
           max(greatest(max(at_end_of_day), 0)) OVER (PARTITION BY account_id ORDER BY tax_year)
               AS high
    FROM invested GROUP BY account_id, tax_year
)
SELECT account_id, tax_year, net_purchases,
       (high - lag(high, 1, 0) OVER (PARTITION BY account_id ORDER BY tax_year))::DECIMAL(28, 2)
           AS subscribed,
       subscribed > 20000 AS exceeds_allowance
FROM years
