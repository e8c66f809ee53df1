WITH lines AS (
  SELECT * FROM landing_sales
  QUALIFY row_number() OVER (PARTITION BY source_file, line_no ORDER BY source_file) = 1
),
annotated AS (
  SELECT *, coalesce(Store_ID = 'Store_ID', false) AND coalesce(Vendor_ID = 'Vendor_ID', false) AND coalesce(Product_SKU = 'Product_SKU', false) AND coalesce(Revenue = 'Revenue', false) AND coalesce(Units_Sold = 'Units_Sold', false) AND coalesce(Transaction_ID = 'Transaction_ID', false) AND coalesce(Day = 'Day', false) AND coalesce(Month = 'Month', false) AND coalesce(Year = 'Year', false) AND coalesce(Quarter = 'Quarter', false) AND coalesce(StoreName = 'StoreName', false) AND coalesce(VendorName = 'VendorName', false) AND coalesce(Category = 'Category', false) AND coalesce(Product_Brand = 'Product_Brand', false) AND coalesce(Discount_Applied = 'Discount_Applied', false) AND coalesce(Customer_Segment = 'Customer_Segment', false) AND coalesce(Sales_Channel = 'Sales_Channel', false) AS is_header,
         CASE WHEN regexp_full_match(Revenue, '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(Revenue AS DECIMAL(10,2)) END AS t_Revenue,
         CASE WHEN regexp_full_match(Units_Sold, '-?[0-9]+') THEN TRY_CAST(Units_Sold AS INTEGER) END AS t_Units_Sold,
         CASE WHEN regexp_full_match(Day, '-?[0-9]+') THEN TRY_CAST(Day AS TINYINT) END AS t_Day,
         CASE WHEN regexp_full_match(Month, '-?[0-9]+') THEN TRY_CAST(Month AS TINYINT) END AS t_Month,
         CASE WHEN regexp_full_match(Year, '-?[0-9]+') THEN TRY_CAST(Year AS SMALLINT) END AS t_Year,
         CASE WHEN regexp_full_match(Quarter, '-?[0-9]+') THEN TRY_CAST(Quarter AS TINYINT) END AS t_Quarter,
         CASE WHEN regexp_full_match(Discount_Applied, '-?[0-9]+(\.[0-9]{1,3})?') THEN TRY_CAST(Discount_Applied AS DECIMAL(4,3)) END AS t_Discount_Applied
  FROM lines
),
checked AS (SELECT *, coalesce(CASE WHEN Revenue IS NOT NULL AND t_Revenue IS NULL THEN 'Revenue' END, CASE WHEN Units_Sold IS NOT NULL AND t_Units_Sold IS NULL THEN 'Units_Sold' END, CASE WHEN Day IS NOT NULL AND t_Day IS NULL THEN 'Day' END, CASE WHEN Month IS NOT NULL AND t_Month IS NULL THEN 'Month' END, CASE WHEN Year IS NOT NULL AND t_Year IS NULL THEN 'Year' END, CASE WHEN Quarter IS NOT NULL AND t_Quarter IS NULL THEN 'Quarter' END, CASE WHEN Discount_Applied IS NOT NULL AND t_Discount_Applied IS NULL THEN 'Discount_Applied' END) AS failed_column FROM annotated),
parsed AS (
  SELECT source_file, line_no, Store_ID, Vendor_ID, Product_SKU, t_Revenue AS Revenue, t_Units_Sold AS Units_Sold, Transaction_ID, t_Day AS Day, t_Month AS Month, t_Year AS Year, t_Quarter AS Quarter, StoreName, VendorName, Category, Product_Brand, t_Discount_Applied AS Discount_Applied, Customer_Segment, Sales_Channel
  FROM checked WHERE NOT is_header AND failed_column IS NULL
)
SELECT * FROM parsed
