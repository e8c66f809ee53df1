WITH cur AS (
  SELECT * FROM bronze_sales
  QUALIFY row_number() OVER (PARTITION BY Transaction_ID ORDER BY Ingested_At DESC, Copy_Run_ID DESC) = 1
),
p AS (
  SELECT Product_SKU, Revenue, Units_Sold
  FROM cur WHERE Product_SKU IS NOT NULL AND Revenue IS NOT NULL AND Units_Sold > 0
),
r AS (
  SELECT Product_SKU,
         CAST(CAST(sign(CAST(Revenue * 100 AS HUGEINT)) * ((abs(CAST(Revenue * 100 AS HUGEINT)) * 200000000000 + Units_Sold) // (2 * Units_Sold)) AS DECIMAL(38,0)) * CAST(0.0000000000001 AS DECIMAL(38,13)) AS DECIMAL(21,13)) AS unit_price
  FROM p
)
SELECT Product_SKU, count(*) AS sales, min(unit_price) AS min_price, max(unit_price) AS max_price,
       CAST(sum(unit_price) AS DOUBLE) / count(*) AS mean_price,
       quantile_cont(CAST(unit_price AS DOUBLE), 0.5) AS median_price
FROM r GROUP BY Product_SKU
