-- uses: clean_lines
SELECT
  category, brand, name,
  format('[{}, {})', band, band + 50) AS top_price_range,
  coalesce(sum(amount), 0)::DOUBLE AS band_sales,
  count(*) OVER (PARTITION BY category, brand, name) AS bands
FROM clean_lines
WHERE band IS NOT NULL
GROUP BY category, brand, name, band
QUALIFY row_number() OVER (PARTITION BY category, brand, name ORDER BY band_sales DESC, band) = 1
