-- uses: clean_lines
SELECT
  category,
  format('[{}, {})', wide_band, wide_band + 100) AS price_band_100,
  coalesce(sum(amount), 0)::DOUBLE AS total_sales,
  coalesce(sum(units), 0)::DOUBLE AS total_units,
  first(price_band_100) OVER (PARTITION BY category ORDER BY total_sales DESC, wide_band)
    AS dominant_band
FROM (SELECT *, floor(price)::BIGINT // 100 * 100 AS wide_band FROM clean_lines)
WHERE price >= 0 AND category IN ('Skincare', 'Cosmetics')
GROUP BY category, wide_band
