-- uses: clean_lines, merge_brand_spellings
SELECT
  category, canonical AS brand,
  format('[{}, {})', band, band + 50) AS price_range,
  coalesce(sum(amount), 0)::DOUBLE AS total_sales,
  coalesce(sum(units), 0)::DOUBLE AS units_sold,
  first(price_range) OVER (PARTITION BY category, canonical ORDER BY total_sales DESC, band)
    AS top_price_range
FROM clean_lines JOIN merge_brand_spellings USING (brand)
WHERE band IS NOT NULL
GROUP BY category, canonical, band
