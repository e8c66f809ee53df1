WITH located AS (
  SELECT DISTINCT b.Transaction_ID, b.Copy_Run_ID, r.status, r.started_at
  FROM bronze_sales b JOIN copy_runs r ON r.run_id = b.Copy_Run_ID
)
SELECT l.Transaction_ID, l.Copy_Run_ID, l.status,
       EXISTS (SELECT 1 FROM located s WHERE s.Transaction_ID = l.Transaction_ID
               AND s.status = 'Succeeded' AND s.started_at > l.started_at) AS recopied
FROM located l WHERE l.status IN ('Failed', 'InProgress')
