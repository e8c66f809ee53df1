WITH cur AS (
  SELECT * FROM bronze_sales
  QUALIFY row_number() OVER (PARTITION BY Transaction_ID ORDER BY Ingested_At DESC, Copy_Run_ID DESC) = 1
),
t AS (
  SELECT Year, Store_ID, CAST(coalesce(sum(Units_Sold), 0) AS BIGINT) AS units
  FROM cur WHERE Store_ID IS NOT NULL AND Year IS NOT NULL GROUP BY Year, Store_ID
)
SELECT Year, Store_ID, units,
       CAST(dense_rank() OVER (PARTITION BY Year ORDER BY units DESC) AS INTEGER) AS dense_rank,
       CAST(row_number() OVER (PARTITION BY Year ORDER BY units DESC, Store_ID ASC) AS INTEGER) AS row_rank,
       CAST(percent_rank() OVER (PARTITION BY Year ORDER BY units DESC) AS DOUBLE) AS percent_rank
FROM t
