WITH dated AS (
  SELECT Transaction_ID, Copy_Run_ID, Ingested_At,
         TRY_CAST(printf('%04d-%02d-%02d', Year, Month, Day) AS DATE) AS sale_date
  FROM bronze_sales WHERE Year BETWEEN 1 AND 9999 AND Month BETWEEN 1 AND 12 AND Day BETWEEN 1 AND 31
)
SELECT Transaction_ID, Copy_Run_ID, sale_date, Ingested_At,
       CAST(CAST(timezone('UTC', Ingested_At) AS DATE) - sale_date AS INTEGER) AS lag_days
FROM dated
WHERE sale_date IS NOT NULL AND CAST(timezone('UTC', Ingested_At) AS DATE) - sale_date > 7
