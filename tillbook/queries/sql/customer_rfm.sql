-- uses: clean_lines
WITH customers AS (
  SELECT
    customer AS customer_display,
    DATE '2025-01-01' - max(day) AS recency_days,
    count(DISTINCT number) AS bills,
    coalesce(sum(amount), 0)::DOUBLE AS total_value
  FROM clean_lines
  WHERE day < DATE '2025-01-01' AND customer IS NOT NULL
  GROUP BY customer
)
SELECT
  *,
  1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS recency_score,
  1 + 5 * (rank() OVER (ORDER BY bills) - 1) // count(*) OVER () AS frequency_score,
  1 + 5 * (rank() OVER (ORDER BY total_value) - 1) // count(*) OVER () AS value_score
FROM customers
