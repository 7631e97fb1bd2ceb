WITH taken AS (
    SELECT trade_id, batch_no
    FROM marked_trades
    LEFT JOIN accounts USING (account_id)
    LEFT JOIN securities USING (security_id)
    WHERE passes
),
lives AS (
    SELECT batch_no AS stored_by,
           (SELECT min(later.batch_no) FROM taken later
            WHERE later.trade_id = t.trade_id
              AND (t.batch_no IS NULL OR later.batch_no > t.batch_no)) AS replaced_by
    FROM taken t
),
batches AS (
    SELECT batch_no, make_timestamp(max(mark)) AS mark, count(*) AS source_rows,
           count(*) FILTER (passes) AS passed_rows
    FROM marked_trades WHERE batch_no IS NOT NULL GROUP BY batch_no
)
SELECT *,
       (SELECT count(*) FROM lives WHERE replaced_by = batch_no) AS replaced_rows,
       (SELECT count(*) FROM lives
        WHERE coalesce(stored_by <= batch_no, true)
          AND coalesce(replaced_by > batch_no, true)) AS stored_rows
FROM batches
