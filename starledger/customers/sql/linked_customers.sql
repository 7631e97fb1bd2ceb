WITH RECURSIVE details AS (
    SELECT customer_id,
           translate(trim(COLUMNS(['email', 'address_line', 'postcode']), ' '),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    FROM (FROM customers UNION ALL BY NAME FROM customer_history)
    SEMI JOIN customers USING (customer_id)
),
links AS (
    SELECT a.customer_id AS one, b.customer_id AS other
    FROM details a JOIN details b USING (email) WHERE email <> ''
    UNION
    SELECT a.customer_id, b.customer_id
    FROM details a JOIN details b USING (address_line, postcode)
    WHERE address_line <> '' AND postcode <> ''
),
reached(customer_id, member) AS (
    SELECT customer_id, customer_id FROM customers
    UNION
    SELECT customer_id, other FROM reached JOIN links ON one = member
)
SELECT customer_id, min(member) AS group_id, count(*) AS group_size
FROM reached GROUP BY customer_id
