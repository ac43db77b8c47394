-- uses: clean_lines
WITH levels AS (
  SELECT
    list_filter([category, brand, name], lambda part: part IS NOT NULL) AS path,
    coalesce(sum(amount), 0)::DOUBLE AS total_sales,
    coalesce(sum(units), 0)::DOUBLE AS units_sold,
    count(DISTINCT number) AS bills
  FROM clean_lines
  GROUP BY ROLLUP (category, brand, name)
  HAVING count(*) > 0
)
SELECT
  ['total', 'category', 'brand', 'product'][len(own.path) + 1] AS level,
  coalesce(own.path[1], '') AS category,
  coalesce(own.path[2], '') AS brand,
  coalesce(own.path[3], '') AS name,
  own.total_sales, own.units_sold, own.bills,
  CASE WHEN len(own.path) > 0 THEN own.total_sales / nullif(parent.total_sales, 0) END
    AS share_of_parent
FROM levels own LEFT JOIN levels parent ON parent.path = array_pop_back(own.path)
