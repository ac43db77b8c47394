-- uses: product_price_range
WITH exact AS (
  SELECT category, brand, name, sum(amount) AS sales, sum(units) AS sold
  FROM clean_lines GROUP BY ALL
),
trimmed AS (
  SELECT
    regexp_replace(
      COLUMNS('^(category|brand|name|price_range)$'),
      '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'
    ) AS '\1',
    rtrim(rtrim(coalesce(sales, 0)::VARCHAR, '0'), '.') AS total_sales,
    rtrim(rtrim(coalesce(sold, 0)::VARCHAR, '0'), '.') AS units_sold
  FROM product_price_range JOIN exact USING (category, brand, name)
)
SELECT regexp_replace(COLUMNS('(.+)'), '^(nan|NaN|<NA>|None|NaT|inf|-inf)$', '') AS '\1'
FROM trimmed
