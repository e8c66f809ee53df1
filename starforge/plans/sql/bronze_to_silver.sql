SELECT Store_ID, Vendor_ID, Product_SKU, Revenue, Units_Sold, Transaction_ID, Day, Month, Year, Quarter, StoreName, VendorName, Category, Product_Brand, Discount_Applied, Customer_Segment, Sales_Channel, Copy_Run_ID, Ingested_At, split_part(Product_SKU, '-', 1) AS Product_Category_Code,
       CASE WHEN Units_Sold = 0 THEN NULL ELSE CAST(CAST(sign(CAST(Revenue * 100 AS HUGEINT)) * sign(Units_Sold) * ((abs(CAST(Revenue * 100 AS HUGEINT)) * 200000000000 + abs(Units_Sold)) // (2 * abs(Units_Sold))) AS DECIMAL(38,0)) * CAST(0.0000000000001 AS DECIMAL(38,13)) AS DECIMAL(21,13)) END AS revenue_per_unit
FROM bronze_sales
