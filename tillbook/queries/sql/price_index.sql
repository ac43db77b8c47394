-- uses: clean_lines
WITH prices AS (
  SELECT category, brand, name, date_trunc('month', day)::DATE AS first_day, price, count(*) AS n
  FROM clean_lines WHERE day IS NOT NULL AND price > 0 GROUP BY ALL
),
months AS (
  SELECT
    category, brand, name, first_day,
    first(price ORDER BY n DESC, price)::DECIMAL(19, 4) AS going, sum(n)::BIGINT AS lines
  FROM prices GROUP BY ALL
),
links AS (
  SELECT
    category, later.first_day, min(earlier.first_day) AS since, count(*) AS products,
    sqrt(
      (sum(later.going * earlier.lines)::DOUBLE / sum(earlier.going * earlier.lines)::DOUBLE)
      * (sum(later.going * later.lines)::DOUBLE / sum(earlier.going * later.lines)::DOUBLE)
    ) AS monthly_factor
  FROM months later JOIN months earlier USING (category, brand, name)
  WHERE earlier.first_day = (
      SELECT max(first_day) FROM months
      WHERE category = later.category AND first_day < later.first_day
    )
    AND later.first_day <= earlier.first_day + INTERVAL 12 MONTH
    AND greatest(later.going, earlier.going) < 5 * least(later.going, earlier.going)
  GROUP BY category, later.first_day
),
based AS (
  SELECT *, (
    SELECT max(since) FROM links opening
    WHERE category = links.category AND first_day <= links.first_day
      AND since NOT IN (SELECT first_day FROM links linked WHERE category = opening.category)
  ) AS base
  FROM links
)
SELECT
  category, strftime(first_day, '%Y-%m') AS month, products, monthly_factor,
  100 * product(monthly_factor) OVER (PARTITION BY category, base ORDER BY first_day)
    AS price_index,
  strftime(base, '%Y-%m') AS base_month
FROM based
