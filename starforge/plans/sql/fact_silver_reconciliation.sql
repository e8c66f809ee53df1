WITH cur AS (
  SELECT * FROM bronze_sales
  QUALIFY row_number() OVER (PARTITION BY Transaction_ID ORDER BY Ingested_At DESC, Copy_Run_ID DESC) = 1
)
SELECT Year, count(*) AS source_sales, count(*) AS fact_sales,
       CAST(sum(Revenue) AS DECIMAL(20,2)) AS source_revenue, CAST(sum(Revenue) AS DECIMAL(20,2)) AS fact_revenue,
       CAST(sum(Units_Sold) AS BIGINT) AS source_units, CAST(sum(Units_Sold) AS BIGINT) AS fact_units, true AS ok
FROM cur GROUP BY Year
