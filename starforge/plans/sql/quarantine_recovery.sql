WITH sales AS (
  SELECT * RENAME (Ingested_At AS arrived), 'bronze_sales' AS source FROM bronze_sales
  UNION ALL BY NAME
  SELECT * EXCLUDE (resend_id) RENAME (Resent_At AS arrived), 'resent_sales' AS source FROM resent_sales
),
checked AS (
  SELECT Transaction_ID, Copy_Run_ID, arrived, source,
    list_contains([Store_ID IS NULL, Vendor_ID IS NULL, Product_SKU IS NULL, Revenue IS NULL, Units_Sold IS NULL,
      Transaction_ID IS NULL, Day IS NULL, Month IS NULL, Year IS NULL, Quarter IS NULL, StoreName IS NULL, VendorName IS NULL,
      Category IS NULL, Product_Brand IS NULL, Discount_Applied IS NULL, Customer_Segment IS NULL, Sales_Channel IS NULL], true) AS missing,
    coalesce(length(Store_ID) > 10, false) OR coalesce(length(Vendor_ID) > 10, false) OR coalesce(length(Product_SKU) > 15, false)
      OR coalesce(length(Transaction_ID) > 15, false) OR coalesce(length(StoreName) > 30, false) OR coalesce(length(VendorName) > 25, false)
      OR coalesce(length(Category) > 20, false) OR coalesce(length(Product_Brand) > 20, false)
      OR coalesce(length(Customer_Segment) > 15, false) OR coalesce(length(Sales_Channel) > 10, false) AS unfit,
    coalesce(Day NOT BETWEEN 1 AND 31, false) OR coalesce(Month NOT BETWEEN 1 AND 12, false)
      OR coalesce(Quarter NOT BETWEEN 1 AND 4, false) OR coalesce(Discount_Applied NOT BETWEEN 0 AND 1, false) AS outside,
    coalesce(Sales_Channel NOT IN ('Online', 'In-Store'), false) AS unknown,
    source = 'bronze_sales' AND count(*) OVER (PARTITION BY source, Transaction_ID, Copy_Run_ID) > 1 AS repeated
  FROM sales
),
valid AS (SELECT * FROM checked WHERE NOT (missing OR unfit OR outside OR unknown OR repeated)),
broken AS (
  SELECT Transaction_ID, Copy_Run_ID, min(arrived) AS arrived,
    list_filter([
      CASE WHEN bool_or(missing) THEN 'check_not_null' END, CASE WHEN bool_or(unfit) THEN 'check_type_fit' END,
      CASE WHEN bool_or(outside) THEN 'check_range' END, CASE WHEN bool_or(unknown) THEN 'check_domain' END,
      CASE WHEN bool_or(repeated) THEN 'check_primary_key' END], lambda x: x IS NOT NULL) AS rules
  FROM checked WHERE source = 'bronze_sales' AND (missing OR unfit OR outside OR unknown OR repeated)
  GROUP BY ALL
)
SELECT b.Transaction_ID, b.Copy_Run_ID, b.rules, v.arrived AS recovered_at, v.source AS recovered_from
FROM broken b JOIN valid v ON v.Transaction_ID = b.Transaction_ID AND v.arrived > b.arrived
QUALIFY row_number() OVER (PARTITION BY b.Transaction_ID, b.Copy_Run_ID ORDER BY v.arrived, v.source) = 1
