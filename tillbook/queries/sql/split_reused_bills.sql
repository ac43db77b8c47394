-- uses: clean_lines
WITH marked AS (
  SELECT
    *, local_time > lag(local_time) OVER (PARTITION BY number ORDER BY local_time) + INTERVAL 6 HOUR
      AS after_pause
  FROM clean_lines
  WHERE number IS NOT NULL AND local_time IS NOT NULL
),
numbered AS (
  SELECT
    *,
    1 + count(*) FILTER (after_pause) OVER (PARTITION BY number ORDER BY local_time) AS purchase_no
  FROM marked
)
SELECT
  number, purchase_no, count(*) OVER (PARTITION BY number) AS purchases,
  min(local_time) AS first_time, max(local_time) AS last_time,
  count(*) AS lines, coalesce(sum(amount), 0)::DOUBLE AS total_sales
FROM numbered
GROUP BY number, purchase_no
