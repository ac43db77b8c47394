-- uses: clean_lines
WITH priced AS (SELECT *, price::DECIMAL(30, 5) AS exact FROM clean_lines WHERE price > 0),
medians AS (
  SELECT category, brand, name, median(exact) AS middle
  FROM priced GROUP BY ALL HAVING count(*) >= 5
)
SELECT
  row_id, category, brand, name, price::DOUBLE AS saleUnitPrice, middle::DOUBLE AS median_price,
  CASE WHEN exact >= 5 * middle THEN 'high' WHEN 5 * exact <= middle THEN 'low' END AS direction
FROM priced JOIN medians USING (category, brand, name)
WHERE direction IS NOT NULL
