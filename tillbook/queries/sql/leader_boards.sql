-- uses: focus_customers
SELECT
  category, 'value' AS ranked_by, by_value AS position, customer_display, spent::DOUBLE AS total
FROM focus_customers
WHERE by_value <= 5
UNION ALL
SELECT category, 'volume', by_volume, customer_display, bought::DOUBLE
FROM focus_customers
WHERE by_volume <= 5
