SELECT coalesce(max(Transaction_ID), (SELECT last_load FROM load_watermark)) AS last_load
FROM bronze_sales WHERE Transaction_ID > (SELECT last_load FROM load_watermark)
