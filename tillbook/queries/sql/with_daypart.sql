-- uses: typed_lines
SELECT
  row_id,
  CASE day_night WHEN 'DAY' THEN '09AM-07PM' WHEN 'NIGHT' THEN '07PM-06AM' END AS time_segment
FROM typed_lines
