-- uses: clean_lines
SELECT
  date_trunc('hour', local_time) AS hour_start, category,
  count(*) FILTER (NOT late) AS lines,
  coalesce(sum(amount) FILTER (NOT late), 0)::DOUBLE AS total_sales,
  coalesce(sum(units) FILTER (NOT late), 0)::DOUBLE AS units_sold,
  count(*) FILTER (late) AS late_lines
FROM (SELECT *, coalesce(loaded_at > instant + INTERVAL 24 HOUR, false) AS late FROM clean_lines)
WHERE local_time IS NOT NULL
GROUP BY ALL
