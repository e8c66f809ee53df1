WITH cur AS (
  SELECT * FROM bronze_sales
  QUALIFY row_number() OVER (PARTITION BY Transaction_ID ORDER BY Ingested_At DESC, Copy_Run_ID DESC) = 1
)
SELECT Store_ID, Year, Month, count(*) AS sales,
       CAST(sum(Revenue) AS DECIMAL(20,2)) AS revenue, CAST(sum(Units_Sold) AS BIGINT) AS units,
       CASE WHEN count(Revenue) > 0 THEN CAST(sum(Revenue) AS DOUBLE) / count(Revenue) END AS avg_sale_value
FROM cur
WHERE Store_ID IS NOT NULL AND Year IS NOT NULL AND Month BETWEEN 1 AND 12
GROUP BY Store_ID, Year, Month
