WITH cur AS (
  SELECT * FROM bronze_sales
  QUALIFY row_number() OVER (PARTITION BY Transaction_ID ORDER BY Ingested_At DESC, Copy_Run_ID DESC) = 1
),
dated AS (
  SELECT Store_ID, Transaction_ID,
         TRY_CAST(printf('%04d-%02d-%02d', Year, Month, Day) AS DATE) AS sale_date
  FROM cur WHERE Store_ID IS NOT NULL AND Year BETWEEN 1 AND 9999 AND Month BETWEEN 1 AND 12 AND Day BETWEEN 1 AND 31
)
SELECT Store_ID, min(sale_date) AS first_sale, max(sale_date) AS last_sale,
       count(DISTINCT sale_date) AS active_days, count(*) AS sales, min(Transaction_ID) AS first_transaction_id
FROM dated WHERE sale_date IS NOT NULL GROUP BY Store_ID
