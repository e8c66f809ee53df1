SELECT Year, StoreName, CAST(sum(Units_Sold) AS BIGINT) AS Total_Units_Sold
FROM bronze_sales GROUP BY Year, StoreName
