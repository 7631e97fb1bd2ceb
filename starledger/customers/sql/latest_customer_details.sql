SELECT DISTINCT ON (customer_id) customer_id, * EXCLUDE (customer_id)
FROM customer_history
WHERE customer_id IS NOT NULL
ORDER BY valid_from DESC NULLS LAST, customer_history_id DESC
