WITH months AS (
  SELECT DISTINCT Year AS y, Month AS m FROM bronze_sales WHERE Year BETWEEN 1 AND 9999 AND Month BETWEEN 1 AND 12
),
closed AS (
  SELECT y, m, Transaction_ID, coalesce(Year = y AND Month = m, false) AS inside, coalesce(Revenue, 0) AS revenue
  FROM months JOIN bronze_sales ON Ingested_At < make_date(y, m, 1) + INTERVAL 2 MONTH
  QUALIFY row_number() OVER (PARTITION BY y, m, Transaction_ID ORDER BY Ingested_At DESC, Copy_Run_ID DESC) = 1
),
cur AS (
  SELECT * FROM bronze_sales
  QUALIFY row_number() OVER (PARTITION BY Transaction_ID ORDER BY Ingested_At DESC, Copy_Run_ID DESC) = 1
),
today AS (
  SELECT Year AS y, Month AS m, Transaction_ID, coalesce(Revenue, 0) AS revenue, true AS inside FROM cur
  WHERE Year BETWEEN 1 AND 9999 AND Month BETWEEN 1 AND 12
),
compared AS (
  SELECT y, m, closed.inside IS NULL AS late,
         CASE WHEN closed.inside THEN closed.revenue ELSE 0 END AS before, coalesce(today.revenue, 0) AS after
  FROM closed FULL JOIN today USING (y, m, Transaction_ID)
  WHERE closed.inside OR today.inside
)
SELECT y AS Year, m AS Month, sum(before) AS closed_revenue,
       count(*) FILTER (late) AS late_sales, coalesce(sum(after) FILTER (late), 0) AS late_revenue,
       count(*) FILTER (NOT late AND after <> before) AS corrected_sales,
       coalesce(sum(after - before) FILTER (NOT late), 0) AS corrected_revenue, sum(after) AS current_revenue
FROM compared GROUP BY ALL
