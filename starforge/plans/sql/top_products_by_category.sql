WITH cur AS (
  SELECT * FROM bronze_sales
  QUALIFY row_number() OVER (PARTITION BY Transaction_ID ORDER BY Ingested_At DESC, Copy_Run_ID DESC) = 1
),
per_product AS (
  SELECT Category, Year, Product_SKU, CAST(sum(Revenue) AS DECIMAL(20,2)) AS revenue,
         CAST(sum(Units_Sold) AS BIGINT) AS units
  FROM cur
  WHERE Category IS NOT NULL AND Year IS NOT NULL AND Product_SKU IS NOT NULL AND Revenue IS NOT NULL
  GROUP BY Category, Year, Product_SKU
)
SELECT Category, Year, CAST(rnk AS INTEGER) AS rank, Product_SKU, revenue, units
FROM (SELECT *, row_number() OVER (PARTITION BY Category, Year ORDER BY revenue DESC, Product_SKU ASC) AS rnk
      FROM per_product)
WHERE rnk <= 10
