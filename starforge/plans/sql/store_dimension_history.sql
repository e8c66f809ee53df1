WITH cur AS (
  SELECT * FROM bronze_sales
  QUALIFY row_number() OVER (PARTITION BY Transaction_ID ORDER BY Ingested_At DESC, Copy_Run_ID DESC) = 1
),
stores AS (
  SELECT Store_ID, row_number() OVER (ORDER BY min(date_trunc('quarter', Ingested_At)), Store_ID) AS dim_store_key
  FROM bronze_sales WHERE Store_ID IS NOT NULL GROUP BY Store_ID
),
named AS (
  SELECT Store_ID, Transaction_ID, StoreName, lower(trim(regexp_replace(nfc_normalize(StoreName), '\s+', ' ', 'g'))) AS match_key
  FROM cur WHERE Store_ID IS NOT NULL AND StoreName IS NOT NULL
),
marked AS (
  SELECT *, lag(match_key) OVER (PARTITION BY Store_ID ORDER BY Transaction_ID) IS DISTINCT FROM match_key AS starts FROM named
),
numbered AS (SELECT *, sum(starts::int) OVER (PARTITION BY Store_ID ORDER BY Transaction_ID) AS period FROM marked),
periods AS (
  SELECT Store_ID, period, max_by(StoreName, Transaction_ID) AS StoreName, min(Transaction_ID) AS valid_from
  FROM numbered GROUP BY Store_ID, period
)
SELECT dim_store_key, Store_ID, StoreName, valid_from,
       lead(valid_from) OVER (PARTITION BY Store_ID ORDER BY period) AS valid_to
FROM periods JOIN stores USING (Store_ID)
