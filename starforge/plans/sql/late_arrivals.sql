WITH located AS (
  SELECT DISTINCT b.Transaction_ID, b.Copy_Run_ID, r.started_at, r.last_load_before
  FROM bronze_sales b JOIN copy_runs r ON r.run_id = b.Copy_Run_ID
)
SELECT l.Transaction_ID, l.Copy_Run_ID, l.last_load_before AS run_cursor,
       NOT EXISTS (SELECT 1 FROM located e WHERE e.Transaction_ID = l.Transaction_ID AND e.started_at < l.started_at) AS first_copy
FROM located l
WHERE l.last_load_before IS NOT NULL AND l.Transaction_ID <= l.last_load_before
