-- uses: clean_lines
WITH RECURSIVE members AS (
  SELECT DISTINCT number, day, brand FROM clean_lines WHERE number IS NOT NULL AND day IS NOT NULL
),
everything AS (SELECT count(DISTINCT (number, day)) AS baskets FROM members),
occurrences (number, day, brands) AS (
  SELECT DISTINCT number, day, []::VARCHAR[] FROM members
  UNION ALL
  SELECT number, day, list_append(brands, brand)
  FROM occurrences JOIN members USING (number, day)
  WHERE len(brands) = 0 OR brand > brands[-1]
  QUALIFY count(*) OVER (PARTITION BY brands, brand)
    >= (SELECT greatest(5, 0.002 * baskets) FROM everything)
)
SELECT
  brands, len(brands) AS size, count(*) AS baskets,
  count(*) / (SELECT baskets FROM everything) AS support
FROM occurrences
WHERE len(brands) > 0
GROUP BY brands
