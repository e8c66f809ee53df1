SELECT Transaction_ID, count(*) AS copies,
  count(DISTINCT (Store_ID, Vendor_ID, Product_SKU, Revenue, Units_Sold, Day, Month, Year, Quarter, StoreName, VendorName, Category, Product_Brand, Discount_Applied, Customer_Segment, Sales_Channel)) AS versions,
  count(DISTINCT Copy_Run_ID) AS runs,
  min(Ingested_At) AS first_ingested_at, max(Ingested_At) AS last_ingested_at,
  list_filter([
    CASE WHEN count(DISTINCT Store_ID) > 1 OR (count(Store_ID) > 0 AND count(Store_ID) < count(*)) THEN 'Store_ID' END,
    CASE WHEN count(DISTINCT Vendor_ID) > 1 OR (count(Vendor_ID) > 0 AND count(Vendor_ID) < count(*)) THEN 'Vendor_ID' END,
    CASE WHEN count(DISTINCT Product_SKU) > 1 OR (count(Product_SKU) > 0 AND count(Product_SKU) < count(*)) THEN 'Product_SKU' END,
    CASE WHEN count(DISTINCT Revenue) > 1 OR (count(Revenue) > 0 AND count(Revenue) < count(*)) THEN 'Revenue' END,
    CASE WHEN count(DISTINCT Units_Sold) > 1 OR (count(Units_Sold) > 0 AND count(Units_Sold) < count(*)) THEN 'Units_Sold' END,
    CASE WHEN count(DISTINCT Day) > 1 OR (count(Day) > 0 AND count(Day) < count(*)) THEN 'Day' END,
    CASE WHEN count(DISTINCT Month) > 1 OR (count(Month) > 0 AND count(Month) < count(*)) THEN 'Month' END,
    CASE WHEN count(DISTINCT Year) > 1 OR (count(Year) > 0 AND count(Year) < count(*)) THEN 'Year' END,
    CASE WHEN count(DISTINCT Quarter) > 1 OR (count(Quarter) > 0 AND count(Quarter) < count(*)) THEN 'Quarter' END,
    CASE WHEN count(DISTINCT StoreName) > 1 OR (count(StoreName) > 0 AND count(StoreName) < count(*)) THEN 'StoreName' END,
    CASE WHEN count(DISTINCT VendorName) > 1 OR (count(VendorName) > 0 AND count(VendorName) < count(*)) THEN 'VendorName' END,
    CASE WHEN count(DISTINCT Category) > 1 OR (count(Category) > 0 AND count(Category) < count(*)) THEN 'Category' END,
    CASE WHEN count(DISTINCT Product_Brand) > 1 OR (count(Product_Brand) > 0 AND count(Product_Brand) < count(*)) THEN 'Product_Brand' END,
    CASE WHEN count(DISTINCT Discount_Applied) > 1 OR (count(Discount_Applied) > 0 AND count(Discount_Applied) < count(*)) THEN 'Discount_Applied' END,
    CASE WHEN count(DISTINCT Customer_Segment) > 1 OR (count(Customer_Segment) > 0 AND count(Customer_Segment) < count(*)) THEN 'Customer_Segment' END,
    CASE WHEN count(DISTINCT Sales_Channel) > 1 OR (count(Sales_Channel) > 0 AND count(Sales_Channel) < count(*)) THEN 'Sales_Channel' END
  ], lambda x: x IS NOT NULL) AS changed_columns
FROM bronze_sales
GROUP BY Transaction_ID
HAVING count(*) > 1
