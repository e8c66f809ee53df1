WITH dp AS (
  SELECT Product_SKU, split_part(Product_SKU, '-', 1) AS Product_Category_Code,
         row_number() OVER (ORDER BY Product_SKU) AS dim_product_key
  FROM (SELECT DISTINCT Product_SKU FROM bronze_sales WHERE Product_SKU IS NOT NULL)
),
ds AS (
  SELECT Store_ID, StoreName, row_number() OVER (ORDER BY Store_ID) AS dim_store_key
  FROM (SELECT Store_ID, StoreName FROM bronze_sales WHERE Store_ID IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY Store_ID ORDER BY Transaction_ID DESC, Ingested_At DESC, Copy_Run_ID DESC) = 1)
),
dv AS (
  SELECT Vendor_ID, row_number() OVER (ORDER BY Vendor_ID) AS dim_vendor_key
  FROM (SELECT DISTINCT Vendor_ID FROM bronze_sales WHERE Vendor_ID IS NOT NULL)
),
dt AS (
  SELECT Transaction_ID, row_number() OVER (ORDER BY Transaction_ID) AS dim_transaction_key
  FROM (SELECT DISTINCT Transaction_ID FROM bronze_sales WHERE Transaction_ID IS NOT NULL)
)
SELECT Product_SKU, Product_Category_Code, dim_product_key FROM dp
