-- uses: bills
SELECT
  began::DATE AS sale_date, count(*) AS transactions, sum(total)::DOUBLE AS total_sales,
  total_sales / transactions AS avg_order_value
FROM bills
WHERE began IS NOT NULL
GROUP BY sale_date
