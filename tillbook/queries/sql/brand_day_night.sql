-- uses: clean_lines
SELECT
  category, brand,
  format('[{}, {})', band, band + 50) AS price_range,
  coalesce(sum(amount) FILTER (day_night = 'DAY'), 0)::DOUBLE AS total_sales_day,
  coalesce(sum(amount) FILTER (day_night = 'NIGHT'), 0)::DOUBLE AS total_sales_night,
  coalesce(sum(units) FILTER (day_night = 'DAY'), 0)::DOUBLE AS units_sold_day,
  coalesce(sum(units) FILTER (day_night = 'NIGHT'), 0)::DOUBLE AS units_sold_night,
  coalesce(sum(amount), 0)::DOUBLE AS total_sales_combined,
  first(price_range) OVER (PARTITION BY category, brand ORDER BY total_sales_combined DESC, band)
    AS top_price_range
FROM clean_lines
WHERE band IS NOT NULL AND day_night <> 'OTHER'
GROUP BY category, brand, band
