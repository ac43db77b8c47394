-- uses: clean_lines
WITH days AS (
  SELECT category, day, coalesce(sum(amount), 0) AS sales
  FROM clean_lines WHERE day IS NOT NULL GROUP BY ALL
),
weeks AS (
  SELECT
    own.category, own.day, own.sales,
    sum(other.sales) FILTER (own.day - other.day <= 6) AS week,
    coalesce(sum(other.sales) FILTER (own.day - other.day >= 7), 0) AS week_before
  FROM days own
  JOIN days other ON other.category = own.category AND own.day - other.day BETWEEN 0 AND 13
  GROUP BY ALL
)
SELECT
  category, day AS sale_date, sales::DOUBLE AS total_sales,
  week::DOUBLE AS week_sales, week_before::DOUBLE AS previous_week_sales,
  CASE WHEN week_before > 0 THEN (week - week_before) / week_before END AS week_change
FROM weeks
