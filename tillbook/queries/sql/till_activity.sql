-- uses: typed_lines
WITH days AS (
  SELECT billed_by, local_time::DATE AS day, count(*) AS lines
  FROM typed_lines WHERE billed_by <> '' AND local_time IS NOT NULL GROUP BY ALL
),
habits AS (
  SELECT billed_by, active.day, median(coalesce(days.lines, 0))::BIGINT AS habit
  FROM (SELECT *, day - 7 * weeks::INT AS then_day FROM days, range(7) back (weeks)) active
  LEFT JOIN (SELECT billed_by, day AS then_day, lines FROM days) days USING (billed_by, then_day)
  GROUP BY ALL
),
calendar AS (
  SELECT DISTINCT billed_by, unnest(
    generate_series(day, DATE '2024-12-31', INTERVAL 7 DAY)
  )::DATE AS sale_date
  FROM days
),
compared AS (
  SELECT
    calendar.billed_by, sale_date, coalesce(days.lines, 0) AS lines,
    coalesce(habit, 0) AS usual_lines
  FROM calendar
  LEFT JOIN days ON days.billed_by = calendar.billed_by AND days.day = sale_date
  ASOF LEFT JOIN habits
    ON habits.billed_by = calendar.billed_by AND isodow(habits.day) = isodow(sale_date)
    AND sale_date > habits.day
)
SELECT
  *,
  CASE
    WHEN usual_lines = 0 THEN NULL
    WHEN pow(lines - usual_lines, 2) < 16 * greatest(lines, usual_lines) THEN 'normal'
    WHEN 2 * lines <= usual_lines THEN 'low'
    WHEN lines >= 2 * usual_lines THEN 'high'
    ELSE 'normal'
  END AS verdict
FROM compared
WHERE sale_date <= DATE '2024-12-31' AND (lines > 0 OR usual_lines > 0)
