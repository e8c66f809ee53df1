WITH cur AS (
  SELECT * FROM bronze_sales
  QUALIFY row_number() OVER (PARTITION BY Transaction_ID ORDER BY Ingested_At DESC, Copy_Run_ID DESC) = 1
),
i AS (
  SELECT Transaction_ID, Year, Month, Day, Quarter,
         list_filter([
           CASE WHEN Day NOT BETWEEN 1 AND 31 OR Month NOT BETWEEN 1 AND 12 OR Quarter NOT BETWEEN 1 AND 4 THEN 'bad_range' END,
           CASE WHEN Day BETWEEN 1 AND 31 AND Month BETWEEN 1 AND 12
                 AND TRY_CAST(printf('%04d-%02d-%02d', Year, Month, Day) AS DATE) IS NULL THEN 'not_a_date' END,
           CASE WHEN Month BETWEEN 1 AND 12 AND Quarter <> (Month + 2) // 3 THEN 'quarter_mismatch' END
         ], lambda x: x IS NOT NULL) AS issues
  FROM cur WHERE Year IS NOT NULL AND Month IS NOT NULL AND Day IS NOT NULL AND Quarter IS NOT NULL
)
SELECT * FROM i WHERE len(issues) > 0
