SELECT * FROM bronze_sales
WHERE Store_ID = 'ST0001' AND Year IS NOT NULL AND Month IS NOT NULL AND Day IS NOT NULL
  AND (Year > 2024 OR (Year = 2024 AND (Month > 11 OR (Month = 11 AND Day >= 1))))
  AND (Year < 2024 OR (Year = 2024 AND (Month < 11 OR (Month = 11 AND Day <= 30))))
