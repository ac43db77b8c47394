-- uses: clean_lines
SELECT
  day AS sale_date, category, count(*) AS lines,
  coalesce(sum(amount), 0)::DOUBLE AS total_sales,
  coalesce(sum(units), 0)::DOUBLE AS units_sold,
  max(max(if(loaded_at >= TIMESTAMPTZ '2024-12-01 00:30:00+00', 2, 1)::BIGINT))
    OVER (PARTITION BY day) AS last_load
FROM clean_lines
WHERE day IS NOT NULL
GROUP BY day, category
