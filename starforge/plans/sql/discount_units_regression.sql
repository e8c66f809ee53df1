WITH cur AS (
  SELECT * FROM bronze_sales
  QUALIFY row_number() OVER (PARTITION BY Transaction_ID ORDER BY Ingested_At DESC, Copy_Run_ID DESC) = 1
),
xy AS (
  SELECT Category, CAST(Discount_Applied * 1000 AS BIGINT) AS x, CAST(Units_Sold AS BIGINT) AS y
  FROM cur WHERE Category IS NOT NULL AND Units_Sold > 0 AND Discount_Applied BETWEEN 0 AND 1
),
s AS (
  SELECT Category, count(*) AS n, CAST(sum(x) AS HUGEINT) AS sx, CAST(sum(y) AS HUGEINT) AS sy,
         CAST(sum(x * x) AS HUGEINT) AS sxx, CAST(sum(x * y) AS HUGEINT) AS sxy, CAST(sum(y * y) AS HUGEINT) AS syy
  FROM xy GROUP BY Category
),
c AS (
  SELECT Category, n, sx, sy, n * sxx - sx * sx AS cxx, n * sxy - sx * sy AS cxy, n * syy - sy * sy AS cyy FROM s
)
SELECT Category, n,
       CASE WHEN cxx <> 0 THEN (CAST(cxy AS DOUBLE) / CAST(cxx AS DOUBLE)) * 1000.0 END AS slope,
       CASE WHEN cxx <> 0
            THEN (CAST(sy AS DOUBLE) - (CAST(cxy AS DOUBLE) / CAST(cxx AS DOUBLE)) * CAST(sx AS DOUBLE)) / CAST(n AS DOUBLE)
            ELSE CAST(sy AS DOUBLE) / CAST(n AS DOUBLE) END AS intercept,
       CASE WHEN cxx <> 0 AND cyy <> 0
            THEN (CAST(cxy AS DOUBLE) * CAST(cxy AS DOUBLE)) / (CAST(cxx AS DOUBLE) * CAST(cyy AS DOUBLE)) END AS r2
FROM c
