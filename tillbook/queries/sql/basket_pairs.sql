-- uses: clean_lines
WITH members AS (
  SELECT number, day, brand, name, count(*) OVER (PARTITION BY brand, name) AS baskets
  FROM clean_lines
  WHERE number IS NOT NULL AND day IS NOT NULL
  GROUP BY number, day, brand, name
)
SELECT
  a.brand AS brand_a, a.name AS name_a, b.brand AS brand_b, b.name AS name_b,
  count(*) AS baskets, a.baskets AS baskets_a, b.baskets AS baskets_b,
  count(*) * (SELECT count(DISTINCT (number, day)) FROM members) / (a.baskets * b.baskets) AS lift
FROM members a JOIN members b USING (number, day)
WHERE (a.brand, a.name) < (b.brand, b.name)
GROUP BY a.brand, a.name, b.brand, b.name, a.baskets, b.baskets
HAVING count(*) >= 3
