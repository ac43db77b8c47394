-- uses: clean_lines
SELECT
  category, day_night,
  format('[{}, {})', band, band + 50) AS price_range,
  coalesce(sum(amount), 0)::DOUBLE AS total_sales,
  coalesce(sum(units), 0)::DOUBLE AS units_sold,
  first(price_range) OVER (PARTITION BY category, day_night ORDER BY total_sales DESC, band)
    AS top_price_range
FROM clean_lines
WHERE band IS NOT NULL
GROUP BY category, day_night, band
