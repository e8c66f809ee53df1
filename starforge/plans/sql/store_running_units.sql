WITH cur AS (
  SELECT * FROM bronze_sales
  QUALIFY row_number() OVER (PARTITION BY Transaction_ID ORDER BY Ingested_At DESC, Copy_Run_ID DESC) = 1
),
m AS (
  SELECT Store_ID, Year, Month, CAST(coalesce(sum(Units_Sold), 0) AS BIGINT) AS units
  FROM cur WHERE Store_ID IS NOT NULL AND Year IS NOT NULL AND Month BETWEEN 1 AND 12
  GROUP BY Store_ID, Year, Month
)
SELECT Store_ID, Year, Month, units,
       CAST(sum(units) OVER (PARTITION BY Store_ID ORDER BY Year, Month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_units,
       CAST(sum(units) OVER (PARTITION BY Store_ID, Year ORDER BY Month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_year_units
FROM m
