WITH cells AS (
    SELECT *, unnest(['email', 'address_line', 'city', 'postcode']) AS attribute,
           unnest([email, address_line, city, postcode]) AS new_value
    FROM (SELECT DISTINCT * FROM customer_history)
    WHERE customer_id IS NOT NULL AND valid_from IS NOT NULL
)
SELECT customer_history_id, attribute, customer_id, valid_from AS changed_on,
       lag(new_value) OVER in_order AS old_value, new_value,
       (valid_from - lag(valid_from) OVER in_order)::INTEGER AS days_since_previous
FROM cells
WINDOW in_order AS (PARTITION BY customer_id, attribute ORDER BY valid_from, customer_history_id)
QUALIFY days_since_previous IS NOT NULL AND old_value IS DISTINCT FROM new_value
