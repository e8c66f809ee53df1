WITH cur AS (
  SELECT * FROM bronze_sales
  QUALIFY row_number() OVER (PARTITION BY Transaction_ID ORDER BY Ingested_At DESC, Copy_Run_ID DESC) = 1
)
SELECT Transaction_ID,
       list_filter([CASE WHEN Product_SKU IS NULL THEN 'product' END, CASE WHEN Store_ID IS NULL THEN 'store' END,
                    CASE WHEN Vendor_ID IS NULL THEN 'vendor' END], lambda x: x IS NOT NULL) AS missing,
       Revenue
FROM cur WHERE Product_SKU IS NULL OR Store_ID IS NULL OR Vendor_ID IS NULL
