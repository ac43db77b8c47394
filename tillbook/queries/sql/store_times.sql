-- uses: typed_lines
WITH zones AS (
  SELECT billed_by, store, known.name AS zone
  FROM cashiers
  LEFT JOIN pg_timezone_names() known ON known.name = coalesce(time_zone, 'Asia/Kolkata')
)
SELECT
  row_id, billed_by, store,
  coalesce(instant, timezone('UTC', try_strptime(
    regexp_extract(date, '^[\t-\r ]*(\d\d/\d\d/\d{4} \d\d:\d\d)[\t-\r ]*$', 1), '%d/%m/%Y %H:%M'
  ))) AS sold_at,
  timezone(zone, sold_at) AS store_time,
  CASE
    WHEN hour(store_time) BETWEEN 9 AND 18 THEN 'DAY'
    WHEN hour(store_time) NOT BETWEEN 6 AND 8 THEN 'NIGHT'
    ELSE 'OTHER'
  END AS day_night
FROM typed_lines JOIN zones USING (billed_by)
