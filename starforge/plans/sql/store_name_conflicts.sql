WITH cur AS (
  SELECT * FROM bronze_sales
  QUALIFY row_number() OVER (PARTITION BY Transaction_ID ORDER BY Ingested_At DESC, Copy_Run_ID DESC) = 1
),
pairs AS (
  SELECT Store_ID, lower(trim(regexp_replace(nfc_normalize(StoreName), '\s+', ' ', 'g'))) AS norm, count(*) AS sales
  FROM cur WHERE Store_ID IS NOT NULL AND StoreName IS NOT NULL GROUP BY 1, 2
)
SELECT 'shared_name' AS kind, norm AS subject, list_sort(list(DISTINCT Store_ID)) AS members, CAST(sum(sales) AS BIGINT) AS sales
FROM pairs GROUP BY norm HAVING count(DISTINCT Store_ID) > 1
UNION ALL
SELECT 'renamed', Store_ID, list_sort(list(DISTINCT norm)), CAST(sum(sales) AS BIGINT)
FROM pairs GROUP BY Store_ID HAVING count(DISTINCT norm) > 1
