-- uses: clean_lines
WITH members AS (
  SELECT
    *, min(day) OVER (PARTITION BY customer) AS joined, strftime(joined, '%Y-%m') AS cohort_month
  FROM clean_lines
  WHERE day IS NOT NULL AND customer IS NOT NULL
),
sizes AS (SELECT cohort_month, count(DISTINCT customer) AS cohort_size FROM members GROUP BY ALL)
SELECT
  cohort_month, date_diff('month', joined, day) AS months_since,
  count(DISTINCT customer) AS active_customers, cohort_size,
  active_customers / cohort_size AS retention,
  coalesce(sum(amount), 0)::DOUBLE AS total_sales
FROM members JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
