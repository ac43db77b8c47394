-- uses: focus_customers
SELECT category, customer_display, bought::DOUBLE AS total_units
FROM focus_customers
WHERE by_volume <= 5
