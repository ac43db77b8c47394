-- uses: bills
SELECT
  weekday, hour, count(number) AS transactions,
  coalesce(sum(total), 0)::DOUBLE AS total_sales,
  total_sales / nullif(transactions, 0) AS avg_order_value
FROM (SELECT weekday, unnest(range(24)) AS hour FROM range(1, 8) days (weekday))
LEFT JOIN bills ON isodow(began) = weekday AND hour(began) = hour
GROUP BY weekday, hour
