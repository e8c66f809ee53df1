WITH cur AS (
  SELECT * FROM bronze_sales
  QUALIFY row_number() OVER (PARTITION BY Transaction_ID ORDER BY Ingested_At DESC, Copy_Run_ID DESC) = 1
)
SELECT CAST(grouping(Category, Sales_Channel) AS INTEGER) AS grouping_id, Category, Sales_Channel,
       count(*) AS sales, CAST(sum(Revenue) AS DECIMAL(20,2)) AS revenue
FROM cur
WHERE Category IS NOT NULL AND Sales_Channel IN ('Online', 'In-Store')
GROUP BY CUBE (Category, Sales_Channel)
