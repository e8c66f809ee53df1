WITH vals AS (
  SELECT 'Sales_Channel' AS column_name, Sales_Channel AS raw_value FROM bronze_sales
  UNION ALL SELECT 'Customer_Segment', Customer_Segment FROM bronze_sales
  UNION ALL SELECT 'Category', Category FROM bronze_sales
),
counted AS (
  SELECT column_name, raw_value, count(*) AS rows,
         replace(replace(lower(trim(nfc_normalize(raw_value))), ' ', ''), '-', '') AS k
  FROM vals WHERE raw_value IS NOT NULL GROUP BY column_name, raw_value
),
ranked AS (
  SELECT *, first_value(raw_value) OVER (PARTITION BY column_name, k ORDER BY rows DESC, raw_value ASC) AS top
  FROM counted
)
SELECT column_name, raw_value,
       CASE WHEN column_name = 'Sales_Channel'
            THEN CASE k WHEN 'online' THEN 'Online' WHEN 'instore' THEN 'In-Store' END
            ELSE top END AS canonical,
       rows
FROM ranked
