SELECT Store_ID, count(*) AS rows, CAST(sum(Units_Sold) AS BIGINT) AS units, CAST(sum(Revenue) AS DECIMAL(20,2)) AS revenue
FROM bronze_sales GROUP BY Store_ID
