-- uses: clean_lines
WITH ranked AS (
  SELECT
    category, brand, name, sum(amount) AS sales,
    row_number() OVER best_first AS position,
    sum(sum(amount)) OVER best_first AS so_far,
    sum(sum(amount)) OVER () AS overall
  FROM clean_lines
  GROUP BY category, brand, name
  HAVING sum(amount) > 0
  WINDOW best_first AS (ORDER BY sum(amount) DESC, category, brand, name)
)
SELECT
  category, brand, name, sales::DOUBLE AS total_sales, position,
  so_far / overall AS cumulative_share,
  CASE
    WHEN so_far - sales < 0.80 * overall THEN 'A'
    WHEN so_far - sales < 0.95 * overall THEN 'B'
    ELSE 'C'
  END AS abc_class
FROM ranked
