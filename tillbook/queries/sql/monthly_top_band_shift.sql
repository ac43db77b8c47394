-- uses: clean_lines
WITH best AS (
  SELECT category, brand, strftime(day, '%Y-%m') AS month, band, coalesce(sum(amount), 0) AS sales
  FROM clean_lines
  WHERE day IS NOT NULL AND band IS NOT NULL
  GROUP BY category, brand, month, band
  QUALIFY row_number() OVER (PARTITION BY category, brand, month ORDER BY sales DESC, band) = 1
)
SELECT
  category, brand, month,
  format('[{}, {})', band, band + 50) AS top_price_range,
  sales::DOUBLE AS band_sales,
  lag(month) OVER in_time AS previous_month,
  band - lag(band) OVER in_time AS shift
FROM best
WINDOW in_time AS (PARTITION BY category, brand ORDER BY month)
