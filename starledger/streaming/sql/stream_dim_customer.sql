SELECT md5(customer_id || '-' || valid_from) AS customer_sk, customer_id AS customer_bk,
       email, address_line, city, postcode, valid_from,
       coalesce((lead(valid_from) OVER in_order)::VARCHAR, '9999-12-31') AS valid_to,
       lead(valid_from) OVER in_order IS NULL AS is_current
FROM daily_versions
WINDOW in_order AS (PARTITION BY customer_id ORDER BY valid_from)
