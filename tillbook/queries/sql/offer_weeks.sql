-- uses: clean_lines
WITH prices AS (
  SELECT
    category, brand, name, date_trunc('week', day)::DATE AS week, price,
    count(*) AS lines, sum(units) AS units
  FROM clean_lines WHERE day IS NOT NULL AND price > 0 GROUP BY ALL
),
weeks AS (
  SELECT
    category, brand, name, week,
    first(price ORDER BY lines DESC, price)::DECIMAL(30, 4) AS going,
    coalesce(sum(units), 0) AS sold
  FROM prices GROUP BY ALL
),
framed AS (
  SELECT
    *,
    max(going) OVER (calendar RANGE BETWEEN 28 PRECEDING AND 1 PRECEDING) AS earlier,
    max(going) OVER (calendar RANGE BETWEEN 1 FOLLOWING AND 28 FOLLOWING) AS later
  FROM weeks
  WINDOW calendar AS (PARTITION BY category, brand, name ORDER BY week - DATE '1970-01-01')
),
judged AS (
  SELECT
    *,
    least(earlier, later) AS regular,
    (going <= 0.95 * earlier AND going <= 0.95 * later AND 5 * going > regular) IS TRUE AS on_offer
  FROM framed
)
SELECT
  category, brand, name, week, going::DOUBLE AS price, regular::DOUBLE AS regular_price,
  sold::DOUBLE AS units_sold,
  (sum(sold) FILTER (NOT on_offer) OVER around)::DOUBLE / count(*) FILTER (NOT on_offer) OVER around
    AS usual_units,
  CASE WHEN usual_units > 0 THEN units_sold / usual_units END AS uplift
FROM judged
WINDOW around AS (
  PARTITION BY category, brand, name ORDER BY week - DATE '1970-01-01'
  RANGE BETWEEN 28 PRECEDING AND 28 FOLLOWING
)
QUALIFY on_offer
