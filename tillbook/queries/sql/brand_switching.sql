-- uses: clean_lines
WITH choices AS (
  SELECT customer, category, day, brand
  FROM clean_lines
  WHERE customer IS NOT NULL AND day IS NOT NULL AND amount > 0
  GROUP BY customer, category, day, brand
  QUALIFY row_number() OVER (
    PARTITION BY customer, category, day ORDER BY sum(amount) DESC, brand
  ) = 1
),
steps AS (
  SELECT
    category, brand AS from_brand,
    lead(brand) OVER (PARTITION BY customer, category ORDER BY day) AS to_brand
  FROM choices
)
SELECT
  category, from_brand, to_brand, count(*) AS moves,
  count(*) / sum(count(*)) OVER (PARTITION BY category, from_brand) AS share
FROM steps
WHERE to_brand IS NOT NULL
GROUP BY category, from_brand, to_brand
