-- uses: clean_lines
SELECT
  sheet_id, number, min(local_time) AS began, coalesce(sum(amount), 0) AS total,
  CASE
    WHEN hour(began) BETWEEN 9 AND 18 THEN '09AM-07PM'
    WHEN hour(began) NOT BETWEEN 6 AND 8 THEN '07PM-06AM'
  END AS time_segment
FROM clean_lines
WHERE number IS NOT NULL
GROUP BY sheet_id, number
