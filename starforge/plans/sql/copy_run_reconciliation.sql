WITH held AS (SELECT Copy_Run_ID AS run_id, count(*) AS bronze_rows FROM bronze_sales GROUP BY Copy_Run_ID)
SELECT r.run_id, r.source_system, r.status, r.rows_copied, coalesce(h.bronze_rows, 0) AS bronze_rows,
       coalesce(h.bronze_rows, 0) - r.rows_copied AS difference,
       coalesce(h.bronze_rows, 0) - r.rows_copied = 0 AS matches
FROM copy_runs r LEFT JOIN held h USING (run_id)
