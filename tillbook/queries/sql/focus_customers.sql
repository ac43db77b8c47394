-- uses: clean_lines
SELECT
  sheet_id, category, customer AS customer_display,
  coalesce(sum(amount), 0) AS spent,
  coalesce(sum(units), 0) AS bought,
  row_number() OVER (PARTITION BY sheet_id, category ORDER BY spent DESC, customer) AS by_value,
  row_number() OVER (PARTITION BY sheet_id, category ORDER BY bought DESC, customer) AS by_volume
FROM clean_lines
WHERE category IN ('Skincare', 'Cosmetics') AND customer IS NOT NULL
GROUP BY sheet_id, category, customer
