WITH verdicts(rule, is_good) AS (
    SELECT unnest(['account_has_customer', 'opened_after_joining']),
           unnest([c.customer_id IS NOT NULL, opened_date >= joined_date])
    FROM accounts a LEFT JOIN customers c ON c.customer_id = a.customer_id
    UNION ALL
    SELECT unnest(['version_has_customer', 'version_after_joining']),
           unnest([c.customer_id IS NOT NULL, valid_from >= joined_date])
    FROM customer_history h LEFT JOIN customers c ON c.customer_id = h.customer_id
    UNION ALL
    SELECT unnest(['positive_quantity', 'positive_price']),
           unnest([coalesce(quantity > 0, false), coalesce(price > 0, false)])
    FROM trades
    UNION ALL
    SELECT 'one_to_three_accounts', count(account_id) BETWEEN 1 AND 3
    FROM customers LEFT JOIN unique_accounts USING (customer_id) GROUP BY customer_id
    UNION ALL
    SELECT unnest(['account_has_customer', 'opened_after_joining', 'version_has_customer',
                   'version_after_joining', 'positive_quantity', 'positive_price',
                   'one_to_three_accounts']), NULL
)
SELECT rule, count(is_good) AS checked, count(*) FILTER (NOT is_good) AS failures,
       failures = 0 AS passed
FROM verdicts GROUP BY rule
