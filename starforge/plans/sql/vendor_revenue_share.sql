WITH cur AS (
  SELECT * FROM bronze_sales
  QUALIFY row_number() OVER (PARTITION BY Transaction_ID ORDER BY Ingested_At DESC, Copy_Run_ID DESC) = 1
),
per_vendor AS (
  SELECT Year, Vendor_ID, count(*) AS sales, CAST(sum(Revenue) AS DECIMAL(20,2)) AS revenue
  FROM cur WHERE Vendor_ID IS NOT NULL AND Year IS NOT NULL AND Revenue IS NOT NULL
  GROUP BY Year, Vendor_ID
)
SELECT Year, Vendor_ID, sales, revenue,
       CASE WHEN sum(revenue) OVER (PARTITION BY Year) <> 0
            THEN CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY Year) AS DOUBLE) END AS share
FROM per_vendor
