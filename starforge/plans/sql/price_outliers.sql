WITH cur AS (
  SELECT * FROM bronze_sales
  QUALIFY row_number() OVER (PARTITION BY Transaction_ID ORDER BY Ingested_At DESC, Copy_Run_ID DESC) = 1
),
r AS (
  SELECT Transaction_ID, Product_SKU,
         CAST(Revenue AS DOUBLE) / Units_Sold AS unit_price
  FROM cur WHERE Product_SKU IS NOT NULL AND Revenue IS NOT NULL AND Units_Sold > 0
),
m AS (
  SELECT Product_SKU, quantile_cont(unit_price, 0.5) AS median_price FROM r
  GROUP BY Product_SKU HAVING count(*) >= 5 AND quantile_cont(unit_price, 0.5) > 0
)
SELECT r.Transaction_ID, r.Product_SKU, r.unit_price, m.median_price, r.unit_price / m.median_price AS ratio
FROM r JOIN m USING (Product_SKU)
WHERE round(r.unit_price / m.median_price, 12) > 3 OR r.unit_price <= 0 OR round(m.median_price / r.unit_price, 12) > 3
