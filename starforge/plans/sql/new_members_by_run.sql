WITH located AS (
  SELECT b.Store_ID, b.Vendor_ID, b.Product_SKU, r.run_id, r.started_at
  FROM bronze_sales b JOIN copy_runs r ON r.run_id = b.Copy_Run_ID
),
fs AS (SELECT Store_ID, arg_min(run_id, (started_at, run_id)) AS run_id FROM located WHERE Store_ID IS NOT NULL GROUP BY Store_ID),
fv AS (SELECT Vendor_ID, arg_min(run_id, (started_at, run_id)) AS run_id FROM located WHERE Vendor_ID IS NOT NULL GROUP BY Vendor_ID),
fp AS (SELECT Product_SKU, arg_min(run_id, (started_at, run_id)) AS run_id FROM located WHERE Product_SKU IS NOT NULL GROUP BY Product_SKU)
SELECT r.run_id, r.started_at,
       (SELECT count(*) FROM bronze_sales b WHERE b.Copy_Run_ID = r.run_id) AS rows,
       (SELECT count(*) FROM fs WHERE fs.run_id = r.run_id) AS new_stores,
       (SELECT count(*) FROM fv WHERE fv.run_id = r.run_id) AS new_vendors,
       (SELECT count(*) FROM fp WHERE fp.run_id = r.run_id) AS new_products
FROM copy_runs r
