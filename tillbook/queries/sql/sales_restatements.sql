-- uses: sheet=line_versions, typed_lines
WITH versions AS (
  SELECT
    *,
    timezone('Asia/Kolkata', last_day(local_time) + INTERVAL 30 HOUR) AS closed,
    (valid_from > closed) IS NOT TRUE AND (valid_to <= closed) IS NOT TRUE AS at_closing,
    (edit_id IS NULL AND valid_from > closed) IS TRUE AS is_late,
    valid_to IS NULL AS is_current
  FROM typed_lines
  WHERE billed_by = 'till-1' AND brand <> '' AND name <> ''
    AND price IS NOT NULL AND label IS NOT NULL AND local_time IS NOT NULL
)
SELECT
  strftime(local_time, '%Y-%m') AS month, label AS category,
  coalesce(sum(amount) FILTER (at_closing), 0)::DOUBLE AS closing_sales,
  coalesce(sum(amount) FILTER (is_late), 0)::DOUBLE AS late_sales,
  coalesce(sum(amount * (is_current::INT - at_closing::INT - is_late::INT)), 0)::DOUBLE
    AS edited_sales,
  coalesce(sum(amount) FILTER (is_current), 0)::DOUBLE AS current_sales
FROM versions
GROUP BY 1, 2
