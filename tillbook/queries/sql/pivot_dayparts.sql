-- uses: clean_lines
SELECT
  category, brand, name,
  coalesce(sum(amount) FILTER (day_night = 'DAY'), 0)::DOUBLE AS total_sales_day,
  coalesce(sum(amount) FILTER (day_night = 'NIGHT'), 0)::DOUBLE AS total_sales_night,
  coalesce(sum(units) FILTER (day_night = 'DAY'), 0)::DOUBLE AS units_sold_day,
  coalesce(sum(units) FILTER (day_night = 'NIGHT'), 0)::DOUBLE AS units_sold_night,
  coalesce(sum(amount), 0)::DOUBLE AS total_sales_combined
FROM clean_lines
WHERE day_night <> 'OTHER'
GROUP BY category, brand, name
