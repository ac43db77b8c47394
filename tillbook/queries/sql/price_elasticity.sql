-- uses: clean_lines
WITH centred AS (
  SELECT
    category, brand, name,
    ln(price) - avg(ln(price)) OVER product AS x,
    ln(units) - avg(ln(units)) OVER product AS y,
    min(price) OVER product < max(price) OVER product AS repriced
  FROM clean_lines
  WHERE price > 0 AND units > 0
  WINDOW product AS (PARTITION BY category, brand, name)
)
SELECT
  category, count(*) AS lines, count(DISTINCT (brand, name)) AS products,
  CASE WHEN bool_or(repriced) THEN sum(x * y) / sum(x * x) END AS elasticity
FROM centred
GROUP BY category
