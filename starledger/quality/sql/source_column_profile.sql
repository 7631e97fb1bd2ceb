WITH cells AS (
    SELECT 'customers' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM customers)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'customer_history', * FROM (SELECT COLUMNS(*)::VARCHAR FROM customer_history)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'accounts', * FROM (SELECT COLUMNS(*)::VARCHAR FROM accounts)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'securities', * FROM (SELECT COLUMNS(*)::VARCHAR FROM securities)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'trades', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM (SELECT * REPLACE (price + 0.0 AS price) FROM trades))
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
counted AS (SELECT *, count(*) AS n FROM cells GROUP BY ALL),
declared AS (
    SELECT 'customers' AS table_name, * FROM (DESCRIBE customers)
    UNION ALL SELECT 'customer_history', * FROM (DESCRIBE customer_history)
    UNION ALL SELECT 'accounts', * FROM (DESCRIBE accounts)
    UNION ALL SELECT 'securities', * FROM (DESCRIBE securities)
    UNION ALL SELECT 'trades', * FROM (DESCRIBE trades)
)
SELECT table_name, column_name, coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS null_count,
       count(cell) AS distinct_count, max(if(cell IS NULL, 0, n)) AS top_count,
       (sum(if(trim(cell, ' ') = '', n, 0)) FILTER (column_type = 'VARCHAR'))::BIGINT
           AS blank_count,
       (max(length(cell)) FILTER (column_type = 'VARCHAR'))::INTEGER AS max_length
FROM declared LEFT JOIN counted USING (table_name, column_name)
GROUP BY table_name, column_name
