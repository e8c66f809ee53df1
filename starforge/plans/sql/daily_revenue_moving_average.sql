WITH cur AS (
  SELECT * FROM bronze_sales
  QUALIFY row_number() OVER (PARTITION BY Transaction_ID ORDER BY Ingested_At DESC, Copy_Run_ID DESC) = 1
),
dated AS (
  SELECT TRY_CAST(printf('%04d-%02d-%02d', Year, Month, Day) AS DATE) AS sale_date, Revenue
  FROM cur WHERE Year BETWEEN 1 AND 9999 AND Month BETWEEN 1 AND 12 AND Day BETWEEN 1 AND 31
),
daily AS (
  SELECT sale_date, CAST(coalesce(sum(Revenue), 0) AS DECIMAL(20,2)) AS revenue
  FROM dated WHERE sale_date IS NOT NULL GROUP BY sale_date
)
SELECT d.sale_date, d.revenue,
       CAST(sum(w.revenue) AS DOUBLE) / 7.0 AS avg_7d,
       CAST(count(*) AS INTEGER) AS days_with_sales
FROM daily d JOIN daily w ON w.sale_date BETWEEN d.sale_date - INTERVAL 6 DAY AND d.sale_date
GROUP BY d.sale_date, d.revenue
