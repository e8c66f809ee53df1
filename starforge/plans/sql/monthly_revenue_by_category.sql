WITH cur AS (
  SELECT * FROM bronze_sales
  QUALIFY row_number() OVER (PARTITION BY Transaction_ID ORDER BY Ingested_At DESC, Copy_Run_ID DESC) = 1
)
SELECT Category, Year, Month, count(*) AS sales,
       CAST(sum(Revenue) AS DECIMAL(20,2)) AS revenue, CAST(sum(Units_Sold) AS BIGINT) AS units
FROM cur
WHERE Category IS NOT NULL AND Year IS NOT NULL AND Month BETWEEN 1 AND 12
GROUP BY Category, Year, Month
