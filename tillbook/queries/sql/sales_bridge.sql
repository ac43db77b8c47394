-- uses: clean_lines
WITH monthly AS (
  SELECT
    category, brand, name, date_trunc('month', day)::DATE AS first_day,
    coalesce(sum(amount), 0) AS sales, coalesce(sum(units), 0) AS sold
  FROM clean_lines WHERE day IS NOT NULL GROUP BY ALL
),
earlier AS (
  SELECT
    category, brand, name, (first_day + INTERVAL 1 MONTH)::DATE AS first_day,
    sales AS old_sales, sold AS old_sold
  FROM monthly
),
pairs AS (
  SELECT
    *,
    CASE
      WHEN sold > 0 AND old_sold > 0
      THEN floor(old_sales::DOUBLE / old_sold::DOUBLE * sold::DOUBLE * 100 + 0.5)::BIGINT * 0.01
      WHEN old_sales IS NOT NULL THEN sales
    END AS at_old_price
  FROM monthly FULL JOIN earlier USING (category, brand, name, first_day)
)
SELECT
  category, strftime(first_day, '%Y-%m') AS month,
  sum(old_sales)::DOUBLE AS previous_sales,
  coalesce(sum(sales - at_old_price), 0)::DOUBLE AS price_effect,
  coalesce(sum(at_old_price - old_sales), 0)::DOUBLE AS volume_effect,
  coalesce(sum(sales) FILTER (old_sales IS NULL), 0)::DOUBLE AS entry_effect,
  coalesce(sum(-old_sales) FILTER (sales IS NULL), 0)::DOUBLE AS exit_effect,
  sum(sales)::DOUBLE AS total_sales
FROM pairs
GROUP BY category, first_day
HAVING count(sales) > 0 AND count(old_sales) > 0
