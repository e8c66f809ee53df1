WITH dup AS (SELECT Transaction_ID FROM bronze_sales GROUP BY Transaction_ID HAVING count(*) > 1),
checked AS (
  SELECT b.*,
         list_filter([
           CASE WHEN b.Store_ID IS NULL OR b.Vendor_ID IS NULL OR b.Product_SKU IS NULL OR b.Revenue IS NULL OR b.Units_Sold IS NULL OR b.Transaction_ID IS NULL OR b.Day IS NULL OR b.Month IS NULL OR b.Year IS NULL OR b.Quarter IS NULL OR b.StoreName IS NULL OR b.VendorName IS NULL OR b.Category IS NULL OR b.Product_Brand IS NULL OR b.Discount_Applied IS NULL OR b.Customer_Segment IS NULL OR b.Sales_Channel IS NULL THEN 'check_not_null' END,
           CASE WHEN length(b.Store_ID) > 10 OR length(b.Vendor_ID) > 10 OR length(b.Product_SKU) > 15 OR length(b.Transaction_ID) > 15 OR length(b.StoreName) > 30 OR length(b.VendorName) > 25 OR length(b.Category) > 20 OR length(b.Product_Brand) > 20 OR length(b.Customer_Segment) > 15 OR length(b.Sales_Channel) > 10 THEN 'check_type_fit' END,
           CASE WHEN b.Day NOT BETWEEN 1 AND 31 OR b.Month NOT BETWEEN 1 AND 12 OR b.Quarter NOT BETWEEN 1 AND 4 OR b.Discount_Applied NOT BETWEEN 0 AND 1 THEN 'check_range' END,
           CASE WHEN b.Sales_Channel NOT IN ('Online', 'In-Store') THEN 'check_domain' END,
           CASE WHEN dup.Transaction_ID IS NOT NULL THEN 'check_primary_key' END
         ], lambda x: x IS NOT NULL) AS rules
  FROM bronze_sales b LEFT JOIN dup ON dup.Transaction_ID = b.Transaction_ID
),
exploded AS (SELECT unnest(rules) AS rule, Copy_Run_ID, Transaction_ID FROM checked WHERE len(rules) > 0)
SELECT rule, Copy_Run_ID, count(*) AS rows, count(DISTINCT Transaction_ID) AS transactions
FROM exploded GROUP BY rule, Copy_Run_ID
