-- uses: clean_lines
WITH marked AS (
  SELECT
    *,
    local_time
      > lag(local_time) OVER (PARTITION BY customer ORDER BY local_time) + INTERVAL 30 MINUTE
      AS after_pause
  FROM clean_lines
  WHERE customer IS NOT NULL AND local_time IS NOT NULL
),
numbered AS (
  SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY customer ORDER BY local_time) AS visit
  FROM marked
)
SELECT
  customer AS customer_display, min(local_time) AS first_time, max(local_time) AS last_time,
  count(*) AS lines, coalesce(sum(amount), 0)::DOUBLE AS total_sales
FROM numbered
GROUP BY customer, visit
