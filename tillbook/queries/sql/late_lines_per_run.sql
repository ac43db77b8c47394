-- uses: clean_lines
SELECT
  run_date, count(*) AS lines, count(*) FILTER (missed > 0) AS late_lines,
  coalesce(sum(amount) FILTER (missed > 0), 0)::DOUBLE AS late_sales, max(missed) AS max_missed
FROM (
  SELECT
    amount,
    (timezone('UTC', loaded_at) - INTERVAL 30 MINUTE)::DATE + 1 AS run_date,
    greatest(run_date - ((timezone('UTC', instant) - INTERVAL 30 MINUTE)::DATE + 1), 0) AS missed
  FROM clean_lines
  WHERE instant IS NOT NULL AND loaded_at IS NOT NULL
)
GROUP BY run_date
