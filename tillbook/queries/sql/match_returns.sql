-- uses: clean_lines
WITH since_first_purchase AS (
  FROM clean_lines
  WHERE customer IS NOT NULL
  QUALIFY local_time >= min(local_time) FILTER (units > 0) OVER (PARTITION BY customer, brand, name)
),
balances AS (
  SELECT row_id, sum(units) OVER (
    PARTITION BY customer, brand, name ORDER BY local_time, units < 0, row_id
  ) AS balance
  FROM since_first_purchase
)
SELECT
  back.row_id, coalesce(back.customer, 'unknown') AS customer_display, back.brand, back.name,
  back.price::DOUBLE AS saleUnitPrice, back.amount::DOUBLE AS totalAmount,
  sale.row_id AS sale_row_id, sale.price::DOUBLE AS price_paid, back.day - sale.day AS days_held,
  balance::DOUBLE AS units_left,
  CASE
    WHEN back.customer IS NULL OR back.local_time IS NULL THEN 'untraceable'
    WHEN sale.row_id IS NULL THEN 'no_purchase'
    WHEN back.price > sale.price THEN 'overpaid'
    WHEN balance < 0 THEN 'over_returned'
    ELSE 'matched'
  END AS verdict
FROM (FROM clean_lines WHERE units < 0) back
LEFT JOIN balances ON balances.row_id = back.row_id
LEFT JOIN (FROM clean_lines WHERE units > 0) sale
  ON sale.customer = back.customer AND sale.brand = back.brand AND sale.name = back.name
  AND sale.local_time <= back.local_time
QUALIFY row_number() OVER (
  PARTITION BY back.row_id ORDER BY sale.local_time DESC, sale.row_id DESC
) = 1
