WITH named AS (
  SELECT Vendor_ID, VendorName, count(*) AS n FROM bronze_sales
  WHERE Vendor_ID IS NOT NULL AND VendorName IS NOT NULL GROUP BY Vendor_ID, VendorName
)
SELECT Vendor_ID, list_sort(list(VendorName)) AS variants, CAST(sum(n) AS BIGINT) AS rows,
       arg_max(VendorName, (n, -rank_in_vendor)) AS top_name,
       count(DISTINCT lower(trim(regexp_replace(nfc_normalize(VendorName), '\s+', ' ', 'g')))) AS normalised_variants
FROM (SELECT *, row_number() OVER (PARTITION BY Vendor_ID ORDER BY VendorName) AS rank_in_vendor FROM named)
GROUP BY Vendor_ID HAVING count(*) > 1
