WITH cur AS (
  SELECT * FROM bronze_sales
  QUALIFY row_number() OVER (PARTITION BY Transaction_ID ORDER BY Ingested_At DESC, Copy_Run_ID DESC) = 1
)
SELECT Category, Year, Quarter, count(*) AS sales,
       count(*) FILTER (WHERE Units_Sold < 0) AS returns,
       CAST(coalesce(-sum(Units_Sold) FILTER (WHERE Units_Sold < 0), 0) AS BIGINT) AS units_returned,
       CAST(coalesce(-sum(Revenue) FILTER (WHERE Units_Sold < 0), 0) AS DECIMAL(20,2)) AS refunded,
       CAST(count(*) FILTER (WHERE Units_Sold < 0) AS DOUBLE) / count(*) AS return_rate
FROM cur WHERE Category IS NOT NULL AND Year IS NOT NULL AND Quarter IS NOT NULL
GROUP BY Category, Year, Quarter
