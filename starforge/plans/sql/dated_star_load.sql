WITH loads AS (
  SELECT *, date_trunc('quarter', Ingested_At) AS load,
         CASE WHEN Year BETWEEN 1 AND 9999 AND Month > 0 AND Day > 0 THEN try_cast(format('{:04d}-{:02d}-{:02d}', Year, Month, Day) AS DATE) END AS Sale_Date
  FROM bronze_sales
),
cur AS (
  SELECT * FROM loads
  QUALIFY row_number() OVER (PARTITION BY Transaction_ID ORDER BY Ingested_At DESC, Copy_Run_ID DESC) = 1
),
dp AS (
  SELECT Product_SKU, row_number() OVER (ORDER BY min(load), Product_SKU) AS dim_product_key FROM loads WHERE Product_SKU IS NOT NULL GROUP BY Product_SKU
),
ds AS (
  SELECT Store_ID, row_number() OVER (ORDER BY min(load), Store_ID) AS dim_store_key FROM loads WHERE Store_ID IS NOT NULL GROUP BY Store_ID
),
dv AS (
  SELECT Vendor_ID, row_number() OVER (ORDER BY min(load), Vendor_ID) AS dim_vendor_key FROM loads WHERE Vendor_ID IS NOT NULL GROUP BY Vendor_ID
),
dt AS (
  SELECT Transaction_ID, row_number() OVER (ORDER BY min(load), Transaction_ID) AS dim_transaction_key FROM loads WHERE Transaction_ID IS NOT NULL GROUP BY Transaction_ID
),
dd AS (
  SELECT Sale_Date, row_number() OVER (ORDER BY min(load), Sale_Date) AS dim_date_key FROM loads WHERE Sale_Date IS NOT NULL GROUP BY Sale_Date
)
SELECT Revenue, Units_Sold, dim_product_key, dim_store_key, dim_transaction_key, dim_vendor_key, dim_date_key
FROM cur
LEFT JOIN dp USING (Product_SKU)
LEFT JOIN ds USING (Store_ID)
LEFT JOIN dv USING (Vendor_ID)
LEFT JOIN dt USING (Transaction_ID)
LEFT JOIN dd USING (Sale_Date)
