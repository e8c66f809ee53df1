SELECT Store_ID, Vendor_ID, Product_SKU, Revenue, Units_Sold, Transaction_ID, Day, Month, Year, Quarter, StoreName, VendorName, Category, Product_Brand, Discount_Applied, Customer_Segment, Sales_Channel, Copy_Run_ID, Ingested_At FROM bronze_sales
WHERE Transaction_ID > (SELECT last_load FROM load_watermark)
