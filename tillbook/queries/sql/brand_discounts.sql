-- uses: clean_lines
SELECT
  category, brand, count(*) AS lines,
  sum(listed)::DOUBLE AS revenue,
  sum(amount)::DOUBLE AS total_sales,
  (sum(listed) - sum(amount))::DOUBLE AS discount,
  discount / revenue AS discount_rate,
  count(*) FILTER (listed - amount >= 1) AS discounted_lines
FROM (SELECT *, price::DECIMAL(38, 4) * units AS listed FROM clean_lines)
WHERE price > 0 AND units > 0 AND amount IS NOT NULL
GROUP BY category, brand
