-- uses: clean_lines
WITH days AS (
  SELECT category, brand, name, day, price
  FROM clean_lines
  WHERE day IS NOT NULL AND price > 0
  GROUP BY category, brand, name, day, price
  QUALIFY row_number() OVER (
    PARTITION BY category, brand, name, day ORDER BY count(*) DESC, price
  ) = 1
),
runs AS (
  SELECT
    *,
    row_number() OVER (PARTITION BY category, brand, name ORDER BY day)
      - row_number() OVER (PARTITION BY category, brand, name, price ORDER BY day) AS run
  FROM days
)
SELECT
  category, brand, name, min(day) AS valid_from,
  lead(min(day)) OVER (PARTITION BY category, brand, name ORDER BY min(day)) AS valid_to,
  price::DOUBLE AS price, count(*) AS selling_days
FROM runs
GROUP BY category, brand, name, runs.price, run
