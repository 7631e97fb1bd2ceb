WITH cells(model, column_name, cell) AS (
    SELECT 'dim_security', unnest(['security_sk', 'security_bk']),
           unnest([security_sk, security_bk::VARCHAR])
    FROM dim_security
    UNION ALL
    SELECT 'dim_account', unnest(['account_sk', 'account_type', 'account_status']),
           unnest([account_sk, account_type, account_status])
    FROM dim_account
    UNION ALL
    SELECT 'dim_customer', unnest(['customer_sk', 'customer_bk', 'is_current']),
           unnest([customer_sk, customer_bk::VARCHAR, is_current::VARCHAR])
    FROM dim_customer
    UNION ALL
    SELECT 'dim_date', 'date_sk', date_sk::VARCHAR FROM dim_date
    UNION ALL
    SELECT 'fact_trades',
           unnest(['trade_bk', 'account_sk', 'security_sk', 'date_sk', 'trade_type']),
           unnest([trade_bk::VARCHAR, account_sk, security_sk, date_sk::VARCHAR, trade_type])
    FROM fact_trades
),
counted AS (SELECT *, count(*) AS n FROM cells GROUP BY ALL),
declared(model, column_name, tests, allowed, parent) AS (
    VALUES ('dim_security', 'security_sk', ['unique', 'not_null'], NULL, NULL),
           ('dim_security', 'security_bk', ['not_null'], NULL, NULL),
           ('dim_account', 'account_sk', ['unique', 'not_null'], NULL, NULL),
           ('dim_account', 'account_type', ['accepted_values'], ['ISA', 'Pension', 'Dealing'],
            NULL),
           ('dim_account', 'account_status', ['accepted_values'], ['Active', 'Closed'], NULL),
           ('dim_customer', 'customer_sk', ['unique', 'not_null'], NULL, NULL),
           ('dim_customer', 'customer_bk', ['not_null'], NULL, NULL),
           ('dim_customer', 'is_current', ['not_null', 'accepted_values'], ['true', 'false'], NULL),
           ('dim_date', 'date_sk', ['unique', 'not_null'], NULL, NULL),
           ('fact_trades', 'trade_bk', ['unique', 'not_null'], NULL, NULL),
           ('fact_trades', 'account_sk', ['not_null', 'relationships'], NULL, 'dim_account'),
           ('fact_trades', 'security_sk', ['not_null', 'relationships'], NULL, 'dim_security'),
           ('fact_trades', 'date_sk', ['not_null', 'relationships'], NULL, 'dim_date'),
           ('fact_trades', 'trade_type', ['accepted_values'], ['BUY', 'SELL'], NULL)
),
results AS (
    SELECT d.model, d.column_name, test,
           coalesce(sum(CASE
               WHEN c.cell IS NULL THEN if(test = 'not_null', c.n, 0)
               WHEN test = 'unique' AND c.n > 1 THEN 1
               WHEN test = 'accepted_values' AND NOT list_contains(allowed, c.cell) THEN 1
               WHEN test = 'relationships' AND p.cell IS NULL THEN c.n
           END), 0)::BIGINT AS failures
    FROM (SELECT *, unnest(tests) AS test FROM declared) d
    LEFT JOIN counted c ON c.model = d.model AND c.column_name = d.column_name
    LEFT JOIN counted p ON p.model = d.parent AND p.column_name = d.column_name AND p.cell = c.cell
    GROUP BY d.model, d.column_name, test
    UNION ALL
    SELECT 'fact_trades', 'trade_timestamp', 'not_before_opened',
           count(*) FILTER (opened_date > trade_timestamp::DATE)
    FROM fact_trades JOIN dim_account USING (account_sk)
)
SELECT *, failures = 0 AS passed FROM results
