SELECT d AS Sale_Date, year(d) AS Year, quarter(d) AS Quarter, month(d) AS Month, day(d) AS Day,
       row_number() OVER (ORDER BY d) AS dim_date_key
FROM (SELECT DISTINCT try_cast(format('{:04d}-{:02d}-{:02d}', Year, Month, Day) AS DATE) AS d
      FROM bronze_sales WHERE Year BETWEEN 1 AND 9999 AND Month > 0 AND Day > 0)
WHERE d IS NOT NULL
