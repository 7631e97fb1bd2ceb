SELECT currency,
       CASE grouping(year, quarter, month)
           WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' ELSE 'all' END AS grain,
       year, quarter, month, count(*) AS trade_count,
       count(DISTINCT account_id) AS active_accounts,
       coalesce(sum(exact_value), 0)::DECIMAL(28, 2) AS gross_value
FROM valued_trades
JOIN unique_securities USING (security_id)
JOIN dim_date ON date_day = trade_date
GROUP BY currency, ROLLUP (year, quarter, month)
