WITH w AS (SELECT last_load FROM load_watermark),
tagged AS (
  SELECT r.run_id, r.source_system, r.status, b.Transaction_ID,
         b.Transaction_ID > (SELECT last_load FROM w) AS above
  FROM bronze_sales b LEFT JOIN copy_runs r ON r.run_id = b.Copy_Run_ID
)
SELECT run_id, source_system, status, count(*) AS rows,
       count(*) FILTER (WHERE above) AS rows_above_cursor,
       count(*) FILTER (WHERE NOT above) AS rows_at_or_below_cursor,
       max(Transaction_ID) AS max_transaction_id
FROM tagged GROUP BY run_id, source_system, status
