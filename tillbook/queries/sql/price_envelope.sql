-- uses: clean_lines
SELECT
  category, brand,
  format(
    '[{}, {})', floor(floor(min(price)) / 50)::BIGINT * 50, ceil(ceil(max(price)) / 50)::BIGINT * 50
  ) AS price_range,
  coalesce(sum(amount), 0)::DOUBLE AS total_sales,
  coalesce(sum(units), 0)::DOUBLE AS units_sold
FROM clean_lines
GROUP BY category, brand
