-- uses: bills
SELECT
  time_segment,
  count(*) AS transactions,
  sum(total)::DOUBLE AS total_sales,
  total_sales / transactions AS avg_order_value
FROM bills
WHERE time_segment IS NOT NULL
GROUP BY time_segment
