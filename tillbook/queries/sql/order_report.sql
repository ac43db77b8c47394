-- uses: brand_bands
SELECT
  row_number() OVER (ORDER BY category, brand, band) AS position,
  * EXCLUDE (sheet_id, band, exact_sales, exact_units)
FROM brand_bands
