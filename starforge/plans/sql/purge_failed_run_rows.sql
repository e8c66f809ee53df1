WITH located AS (
  SELECT DISTINCT b.Transaction_ID, b.Copy_Run_ID, r.status, r.started_at
  FROM bronze_sales b JOIN copy_runs r ON r.run_id = b.Copy_Run_ID
),
removable AS (
  SELECT l.Transaction_ID, l.Copy_Run_ID FROM located l
  WHERE l.status IN ('Failed', 'InProgress')
    AND EXISTS (SELECT 1 FROM located s WHERE s.Transaction_ID = l.Transaction_ID
                AND s.status = 'Succeeded' AND s.started_at > l.started_at)
)
SELECT b.* FROM bronze_sales b
WHERE NOT EXISTS (SELECT 1 FROM removable x WHERE x.Transaction_ID = b.Transaction_ID AND x.Copy_Run_ID = b.Copy_Run_ID)
