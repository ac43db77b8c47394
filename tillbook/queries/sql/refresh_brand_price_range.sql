-- uses: sheet=both_sheets, brand_bands
SELECT
  category, brand, price_range, edited.total_sales, edited.units_sold, edited.top_price_range,
  CASE
    WHEN loaded.sheet_id IS NULL THEN 'added'
    WHEN edited.sheet_id IS NULL THEN 'removed'
    WHEN (loaded.exact_sales, loaded.exact_units, loaded.top_price_range)
       = (edited.exact_sales, edited.exact_units, edited.top_price_range) THEN 'same'
    ELSE 'changed'
  END AS change
FROM (SELECT * FROM brand_bands WHERE sheet_id = 0) loaded
FULL JOIN (SELECT * FROM brand_bands WHERE sheet_id = 1) edited USING (category, brand, price_range)
