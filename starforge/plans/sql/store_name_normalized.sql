SELECT StoreName AS raw_name,
       trim(regexp_replace(nfc_normalize(StoreName), '\s+', ' ', 'g')) AS normalised,
       lower(trim(regexp_replace(nfc_normalize(StoreName), '\s+', ' ', 'g'))) AS match_key,
       count(*) AS rows
FROM bronze_sales WHERE StoreName IS NOT NULL GROUP BY StoreName
