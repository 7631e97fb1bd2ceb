WITH latest AS (
    SELECT DISTINCT ON (customer_id) * FROM customer_history WHERE customer_id IS NOT NULL
    ORDER BY valid_from DESC NULLS LAST, customer_history_id DESC
)
SELECT customer_id, 'differs' AS issue, concat_ws(',',
       if(c.email IS DISTINCT FROM l.email, 'email', NULL),
       if(c.address_line IS DISTINCT FROM l.address_line, 'address_line', NULL),
       if(c.city IS DISTINCT FROM l.city, 'city', NULL),
       if(c.postcode IS DISTINCT FROM l.postcode, 'postcode', NULL)) AS differing_columns
FROM customers c JOIN latest l USING (customer_id)
WHERE differing_columns <> ''
UNION ALL SELECT customer_id, 'no_history', NULL FROM customers ANTI JOIN latest USING (customer_id)
UNION ALL
SELECT customer_id, 'no_customer', NULL FROM latest ANTI JOIN customers USING (customer_id)
