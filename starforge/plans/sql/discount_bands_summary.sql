WITH cur AS (
  SELECT * FROM bronze_sales
  QUALIFY row_number() OVER (PARTITION BY Transaction_ID ORDER BY Ingested_At DESC, Copy_Run_ID DESC) = 1
),
b AS (
  SELECT *, CASE WHEN Discount_Applied < 0 OR Discount_Applied > 1 THEN 'invalid'
                 WHEN Discount_Applied = 0 THEN 'none'
                 WHEN Discount_Applied <= 0.1 THEN '0-10%'
                 WHEN Discount_Applied <= 0.2 THEN '10-20%'
                 WHEN Discount_Applied <= 0.3 THEN '20-30%'
                 ELSE '30%+' END AS band
  FROM cur WHERE Category IS NOT NULL AND Discount_Applied IS NOT NULL
)
SELECT Category, band, count(*) AS sales, CAST(sum(Units_Sold) AS BIGINT) AS units,
       CAST(sum(Revenue) AS DECIMAL(20,2)) AS revenue,
       CASE WHEN count(Units_Sold) > 0 THEN CAST(sum(Units_Sold) AS DOUBLE) / count(Units_Sold) END AS avg_units
FROM b GROUP BY Category, band
