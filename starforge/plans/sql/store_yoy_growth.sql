WITH cur AS (
  SELECT * FROM bronze_sales
  QUALIFY row_number() OVER (PARTITION BY Transaction_ID ORDER BY Ingested_At DESC, Copy_Run_ID DESC) = 1
),
t AS (
  SELECT Store_ID, Year, CAST(coalesce(sum(Units_Sold), 0) AS BIGINT) AS units,
         CAST(coalesce(sum(Revenue), 0) AS DECIMAL(20,2)) AS revenue
  FROM cur WHERE Store_ID IS NOT NULL AND Year IS NOT NULL GROUP BY Store_ID, Year
)
SELECT t.Store_ID, t.Year, t.units, t.revenue, p.units AS prev_units, p.revenue AS prev_revenue,
       CASE WHEN p.units <> 0 THEN CAST(t.units AS DOUBLE) / CAST(p.units AS DOUBLE) - 1 END AS units_growth,
       CASE WHEN p.revenue <> 0 THEN CAST(t.revenue AS DOUBLE) / CAST(p.revenue AS DOUBLE) - 1 END AS revenue_growth
FROM t LEFT JOIN t AS p ON p.Store_ID = t.Store_ID AND p.Year = t.Year - 1
