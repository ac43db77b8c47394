-- uses: clean_lines
WITH visits AS (
  SELECT DISTINCT customer, category, day
  FROM clean_lines WHERE customer IS NOT NULL AND amount > 0 AND year(day) = 2024
),
waits AS (
  SELECT
    category, lead(day) OVER (PARTITION BY customer, category ORDER BY day) - day AS days,
    coalesce(days, DATE '2024-12-31' - day) AS observed
  FROM visits
),
steps AS (
  SELECT category, comebacks.days, count(*) AS waiting, returned
  FROM (
    SELECT category, days, count(*) AS returned FROM waits WHERE days IS NOT NULL GROUP BY ALL
  ) comebacks
  JOIN waits USING (category)
  WHERE observed >= comebacks.days
  GROUP BY category, comebacks.days, returned
)
SELECT
  *, 1 - product(1 - returned / waiting) OVER (PARTITION BY category ORDER BY days) AS share_back
FROM steps
