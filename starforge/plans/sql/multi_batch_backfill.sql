WITH batches AS (
  SELECT DISTINCT b.Copy_Run_ID, r.started_at FROM bronze_sales b LEFT JOIN copy_runs r ON r.run_id = b.Copy_Run_ID
),
ordered AS (
  SELECT Copy_Run_ID, row_number() OVER (ORDER BY started_at IS NULL, started_at, Copy_Run_ID) AS batch_no FROM batches
),
per AS (
  SELECT b.Store_ID, o.batch_no, b.StoreName, b.Transaction_ID, b.Ingested_At, b.Copy_Run_ID
  FROM bronze_sales b JOIN ordered o USING (Copy_Run_ID) WHERE b.Store_ID IS NOT NULL
),
span AS (SELECT Store_ID, min(batch_no) AS first_batch, max(batch_no) AS last_batch FROM per GROUP BY Store_ID),
named AS (
  SELECT p.Store_ID, p.StoreName FROM per p JOIN span s ON s.Store_ID = p.Store_ID AND p.batch_no = s.last_batch
  QUALIFY row_number() OVER (PARTITION BY p.Store_ID ORDER BY p.Transaction_ID DESC, p.Ingested_At DESC, p.Copy_Run_ID DESC) = 1
)
SELECT s.Store_ID, n.StoreName, row_number() OVER (ORDER BY s.first_batch, s.Store_ID) AS dim_store_key
FROM span s JOIN named n USING (Store_ID)
