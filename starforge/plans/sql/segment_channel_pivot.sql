WITH cur AS (
  SELECT * FROM bronze_sales
  QUALIFY row_number() OVER (PARTITION BY Transaction_ID ORDER BY Ingested_At DESC, Copy_Run_ID DESC) = 1
),
g AS (
  SELECT Customer_Segment, Year,
         CAST(coalesce(sum(Revenue) FILTER (WHERE Sales_Channel = 'Online'), 0) AS DECIMAL(20,2)) AS online_revenue,
         CAST(coalesce(sum(Revenue) FILTER (WHERE Sales_Channel = 'In-Store'), 0) AS DECIMAL(20,2)) AS instore_revenue,
         CAST(coalesce(sum(Revenue) FILTER (WHERE Sales_Channel IS NULL OR Sales_Channel NOT IN ('Online', 'In-Store')), 0)
              AS DECIMAL(20,2)) AS other_revenue
  FROM cur WHERE Customer_Segment IS NOT NULL AND Year IS NOT NULL AND Revenue IS NOT NULL
  GROUP BY Customer_Segment, Year
)
SELECT *, CAST(online_revenue + instore_revenue + other_revenue AS DECIMAL(20,2)) AS total_revenue FROM g
