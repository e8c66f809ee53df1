WITH arrived AS (
  SELECT *, dense_rank() OVER (ORDER BY date_trunc('quarter', Ingested_At)) AS load FROM bronze_sales
),
withdrawn AS (
  SELECT run_id FROM copy_runs WHERE status = 'Succeeded' ORDER BY started_at DESC, run_id DESC LIMIT 1
),
steps AS (SELECT unnest(range(1, (SELECT max(load) FROM arrived) + 2)) AS step),
held AS (
  SELECT step, arrived.* FROM steps JOIN arrived ON load <= step
  WHERE step <= (SELECT max(load) FROM arrived) OR Copy_Run_ID NOT IN (SELECT run_id FROM withdrawn)
),
cur AS (
  SELECT * FROM held
  QUALIFY row_number() OVER (PARTITION BY step, Transaction_ID ORDER BY Ingested_At DESC, Copy_Run_ID DESC) = 1
),
report AS (
  SELECT step, Year, StoreName, count(*) AS sales, sum(Units_Sold)::BIGINT AS units, sum(Revenue)::DECIMAL(20,2) AS revenue
  FROM cur GROUP BY ALL
),
known AS (SELECT DISTINCT Year, StoreName FROM report),
filled AS (
  SELECT steps.step, known.Year, known.StoreName, coalesce(sales, 0) AS sales, units, revenue
  FROM steps CROSS JOIN known LEFT JOIN report
    ON report.step = steps.step AND report.Year IS NOT DISTINCT FROM known.Year AND report.StoreName IS NOT DISTINCT FROM known.StoreName
)
SELECT step::INTEGER AS step, Year, StoreName, sales, units AS Total_Units_Sold, revenue FROM filled
WINDOW same_group AS (PARTITION BY Year, StoreName ORDER BY step)
QUALIFY sales IS DISTINCT FROM lag(sales, 1, 0) OVER same_group
     OR units IS DISTINCT FROM lag(units) OVER same_group
     OR revenue IS DISTINCT FROM lag(revenue) OVER same_group
