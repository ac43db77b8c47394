-- uses: clean_lines
SELECT
  sheet_id, category, brand, band,
  format('[{}, {})', band, band + 50) AS price_range,
  coalesce(sum(amount), 0) AS exact_sales, exact_sales::DOUBLE AS total_sales,
  coalesce(sum(units), 0) AS exact_units, exact_units::DOUBLE AS units_sold,
  first(price_range) OVER (PARTITION BY sheet_id, category, brand ORDER BY exact_sales DESC, band)
    AS top_price_range
FROM clean_lines
WHERE band IS NOT NULL
GROUP BY sheet_id, category, brand, band
