SELECT 'Store_ID' AS column_name, count(*) AS rows, count(*) - count(Store_ID) AS nulls, count(DISTINCT Store_ID) AS distinct_values, CAST(min(Store_ID) AS VARCHAR) AS min_value, CAST(max(Store_ID) AS VARCHAR) AS max_value FROM bronze_sales
UNION ALL
SELECT 'Vendor_ID' AS column_name, count(*) AS rows, count(*) - count(Vendor_ID) AS nulls, count(DISTINCT Vendor_ID) AS distinct_values, CAST(min(Vendor_ID) AS VARCHAR) AS min_value, CAST(max(Vendor_ID) AS VARCHAR) AS max_value FROM bronze_sales
UNION ALL
SELECT 'Product_SKU' AS column_name, count(*) AS rows, count(*) - count(Product_SKU) AS nulls, count(DISTINCT Product_SKU) AS distinct_values, CAST(min(Product_SKU) AS VARCHAR) AS min_value, CAST(max(Product_SKU) AS VARCHAR) AS max_value FROM bronze_sales
UNION ALL
SELECT 'Revenue' AS column_name, count(*) AS rows, count(*) - count(Revenue) AS nulls, count(DISTINCT Revenue) AS distinct_values, CAST(min(Revenue) AS VARCHAR) AS min_value, CAST(max(Revenue) AS VARCHAR) AS max_value FROM bronze_sales
UNION ALL
SELECT 'Units_Sold' AS column_name, count(*) AS rows, count(*) - count(Units_Sold) AS nulls, count(DISTINCT Units_Sold) AS distinct_values, CAST(min(Units_Sold) AS VARCHAR) AS min_value, CAST(max(Units_Sold) AS VARCHAR) AS max_value FROM bronze_sales
UNION ALL
SELECT 'Transaction_ID' AS column_name, count(*) AS rows, count(*) - count(Transaction_ID) AS nulls, count(DISTINCT Transaction_ID) AS distinct_values, CAST(min(Transaction_ID) AS VARCHAR) AS min_value, CAST(max(Transaction_ID) AS VARCHAR) AS max_value FROM bronze_sales
UNION ALL
SELECT 'Day' AS column_name, count(*) AS rows, count(*) - count(Day) AS nulls, count(DISTINCT Day) AS distinct_values, CAST(min(Day) AS VARCHAR) AS min_value, CAST(max(Day) AS VARCHAR) AS max_value FROM bronze_sales
UNION ALL
SELECT 'Month' AS column_name, count(*) AS rows, count(*) - count(Month) AS nulls, count(DISTINCT Month) AS distinct_values, CAST(min(Month) AS VARCHAR) AS min_value, CAST(max(Month) AS VARCHAR) AS max_value FROM bronze_sales
UNION ALL
SELECT 'Year' AS column_name, count(*) AS rows, count(*) - count(Year) AS nulls, count(DISTINCT Year) AS distinct_values, CAST(min(Year) AS VARCHAR) AS min_value, CAST(max(Year) AS VARCHAR) AS max_value FROM bronze_sales
UNION ALL
SELECT 'Quarter' AS column_name, count(*) AS rows, count(*) - count(Quarter) AS nulls, count(DISTINCT Quarter) AS distinct_values, CAST(min(Quarter) AS VARCHAR) AS min_value, CAST(max(Quarter) AS VARCHAR) AS max_value FROM bronze_sales
UNION ALL
SELECT 'StoreName' AS column_name, count(*) AS rows, count(*) - count(StoreName) AS nulls, count(DISTINCT StoreName) AS distinct_values, CAST(min(StoreName) AS VARCHAR) AS min_value, CAST(max(StoreName) AS VARCHAR) AS max_value FROM bronze_sales
UNION ALL
SELECT 'VendorName' AS column_name, count(*) AS rows, count(*) - count(VendorName) AS nulls, count(DISTINCT VendorName) AS distinct_values, CAST(min(VendorName) AS VARCHAR) AS min_value, CAST(max(VendorName) AS VARCHAR) AS max_value FROM bronze_sales
UNION ALL
SELECT 'Category' AS column_name, count(*) AS rows, count(*) - count(Category) AS nulls, count(DISTINCT Category) AS distinct_values, CAST(min(Category) AS VARCHAR) AS min_value, CAST(max(Category) AS VARCHAR) AS max_value FROM bronze_sales
UNION ALL
SELECT 'Product_Brand' AS column_name, count(*) AS rows, count(*) - count(Product_Brand) AS nulls, count(DISTINCT Product_Brand) AS distinct_values, CAST(min(Product_Brand) AS VARCHAR) AS min_value, CAST(max(Product_Brand) AS VARCHAR) AS max_value FROM bronze_sales
UNION ALL
SELECT 'Discount_Applied' AS column_name, count(*) AS rows, count(*) - count(Discount_Applied) AS nulls, count(DISTINCT Discount_Applied) AS distinct_values, CAST(min(Discount_Applied) AS VARCHAR) AS min_value, CAST(max(Discount_Applied) AS VARCHAR) AS max_value FROM bronze_sales
UNION ALL
SELECT 'Customer_Segment' AS column_name, count(*) AS rows, count(*) - count(Customer_Segment) AS nulls, count(DISTINCT Customer_Segment) AS distinct_values, CAST(min(Customer_Segment) AS VARCHAR) AS min_value, CAST(max(Customer_Segment) AS VARCHAR) AS max_value FROM bronze_sales
UNION ALL
SELECT 'Sales_Channel' AS column_name, count(*) AS rows, count(*) - count(Sales_Channel) AS nulls, count(DISTINCT Sales_Channel) AS distinct_values, CAST(min(Sales_Channel) AS VARCHAR) AS min_value, CAST(max(Sales_Channel) AS VARCHAR) AS max_value FROM bronze_sales
UNION ALL
SELECT 'Copy_Run_ID' AS column_name, count(*) AS rows, count(*) - count(Copy_Run_ID) AS nulls, count(DISTINCT Copy_Run_ID) AS distinct_values, CAST(min(Copy_Run_ID) AS VARCHAR) AS min_value, CAST(max(Copy_Run_ID) AS VARCHAR) AS max_value FROM bronze_sales
UNION ALL
SELECT 'Ingested_At' AS column_name, count(*) AS rows, count(*) - count(Ingested_At) AS nulls, count(DISTINCT Ingested_At) AS distinct_values, strftime(timezone('UTC', min(Ingested_At)), '%Y-%m-%d %H:%M:%S.%f') AS min_value, strftime(timezone('UTC', max(Ingested_At)), '%Y-%m-%d %H:%M:%S.%f') AS max_value FROM bronze_sales
