SELECT CAST(date_trunc('hour', timezone('UTC', Ingested_At)) AS TIMESTAMP) AS window_start,
       CAST(date_trunc('hour', timezone('UTC', Ingested_At)) + INTERVAL 1 HOUR AS TIMESTAMP) AS window_end,
       count(*) AS rows, CAST(sum(Revenue) AS DECIMAL(20,2)) AS revenue, CAST(sum(Units_Sold) AS BIGINT) AS units,
       count(DISTINCT Copy_Run_ID) AS runs
FROM bronze_sales GROUP BY 1, 2
