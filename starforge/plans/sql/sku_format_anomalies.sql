WITH s AS (SELECT Product_SKU, count(*) AS rows FROM bronze_sales WHERE Product_SKU IS NOT NULL GROUP BY Product_SKU),
i AS (
  SELECT Product_SKU, rows,
         list_filter([
           CASE WHEN strpos(Product_SKU, '-') = 0 THEN 'no_hyphen' END,
           CASE WHEN length(Product_SKU) - length(replace(Product_SKU, '-', '')) > 1 THEN 'extra_hyphen' END,
           CASE WHEN starts_with(Product_SKU, '-') THEN 'leading_hyphen' END,
           CASE WHEN length(Product_SKU) > 15 THEN 'too_long' END,
           CASE WHEN regexp_matches(Product_SKU, '\p{Ll}') THEN 'lower_case' END
         ], lambda x: x IS NOT NULL) AS issues
  FROM s
)
SELECT Product_SKU, issues, split_part(Product_SKU, '-', 1) AS category_code, rows FROM i WHERE len(issues) > 0
