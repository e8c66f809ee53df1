WITH cur AS (
  SELECT * FROM bronze_sales
  QUALIFY row_number() OVER (PARTITION BY Transaction_ID ORDER BY Ingested_At DESC, Copy_Run_ID DESC) = 1
)
SELECT Store_ID, Year,
       count(*) FILTER (WHERE Sales_Channel = 'Online') AS online_sales,
       count(*) FILTER (WHERE Sales_Channel = 'In-Store') AS instore_sales,
       CAST(coalesce(sum(Revenue) FILTER (WHERE Sales_Channel = 'Online'), 0) AS DECIMAL(20,2)) AS online_revenue,
       CAST(coalesce(sum(Revenue) FILTER (WHERE Sales_Channel = 'In-Store'), 0) AS DECIMAL(20,2)) AS instore_revenue,
       CAST(count(*) FILTER (WHERE Sales_Channel = 'Online') AS DOUBLE) / count(*) AS online_share
FROM cur
WHERE Store_ID IS NOT NULL AND Year IS NOT NULL AND Sales_Channel IN ('Online', 'In-Store')
GROUP BY Store_ID, Year
