-- uses: clean_lines
WITH loaded AS (
  SELECT
    *, coalesce(customer, 'unknown') AS customer_display,
    if(loaded_at >= TIMESTAMPTZ '2024-12-01 00:30:00+00', 2, 1)::BIGINT AS load_no
  FROM clean_lines
),
firsts AS (
  SELECT
    *,
    min(load_no) OVER (PARTITION BY category, brand, name) AS product_load,
    min(load_no) OVER (PARTITION BY customer_display) AS customer_load
  FROM loaded
)
SELECT
  row_id, day AS sale_date,
  dense_rank() OVER (ORDER BY product_load, category, brand, name) AS product_key,
  dense_rank() OVER (ORDER BY customer_load, customer_display) AS customer_key,
  category, brand, name, customer_display, product_load, customer_load,
  units::DOUBLE AS quantity, amount::DOUBLE AS totalAmount
FROM firsts
