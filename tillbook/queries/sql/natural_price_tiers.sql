-- Prices are counted in ten-thousandths, so that all arithmetic is on whole numbers.
-- uses: unusual_prices
WITH RECURSIVE prices AS (
  SELECT
    category, (price::DECIMAL(38, 4) * 10000)::HUGEINT AS price,
    row_number() OVER (PARTITION BY category ORDER BY price) AS place,
    count(*) OVER (PARTITION BY category) AS n
  FROM clean_lines ANTI JOIN unusual_prices USING (row_id)
  WHERE price > 0
),
tiers (pass, category, centre, lines, lowest, highest) AS (
  SELECT DISTINCT 0, category, price, 0::BIGINT, price, price
  FROM prices
  WHERE place IN (ceil(n / 8), ceil(3 * n / 8), ceil(5 * n / 8), ceil(7 * n / 8))
  UNION ALL
  SELECT
    pass + 1, category, (2 * sum(price) + count(*)) // (2 * count(*)),
    count(*), min(price), max(price)
  FROM (
    SELECT pass, category, price, first(centre ORDER BY abs(price - centre), centre) AS nearest
    FROM prices JOIN tiers USING (category)
    WHERE pass < 10
    GROUP BY pass, category, place, price
  )
  GROUP BY pass, category, nearest
)
SELECT
  category, row_number() OVER (PARTITION BY category ORDER BY centre) AS tier,
  centre / 10000 AS centre, lines, lowest / 10000 AS min_price, highest / 10000 AS max_price
FROM tiers
WHERE pass = 10
