WITH cur AS (
  SELECT * FROM bronze_sales
  QUALIFY row_number() OVER (PARTITION BY Transaction_ID ORDER BY Ingested_At DESC, Copy_Run_ID DESC) = 1
),
marked AS (
  SELECT Store_ID, Transaction_ID, StoreName,
         CASE WHEN row_number() OVER w = 1 OR StoreName IS DISTINCT FROM lag(StoreName) OVER w THEN 1 ELSE 0 END AS start
  FROM cur WHERE Store_ID IS NOT NULL
  WINDOW w AS (PARTITION BY Store_ID ORDER BY Transaction_ID)
),
numbered AS (
  SELECT *, sum(start) OVER (PARTITION BY Store_ID ORDER BY Transaction_ID ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS version
  FROM marked
),
runs AS (
  SELECT Store_ID, CAST(version AS INTEGER) AS version, any_value(StoreName) AS StoreName,
         min(Transaction_ID) AS first_transaction_id, max(Transaction_ID) AS last_transaction_id, count(*) AS sales
  FROM numbered GROUP BY Store_ID, version
)
SELECT *, version = max(version) OVER (PARTITION BY Store_ID) AS is_current FROM runs
