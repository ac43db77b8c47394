-- uses: clean_lines
SELECT
  category, brand, name,
  coalesce(sum(amount), 0)::DOUBLE AS total_sales,
  coalesce(sum(units), 0)::DOUBLE AS units_sold,
  row_number() OVER (PARTITION BY category ORDER BY coalesce(sum(amount), 0) DESC, brand, name)
    AS position
FROM clean_lines
GROUP BY category, brand, name
QUALIFY position <= 5
