-- uses: focus_customers
SELECT category, customer_display, spent::DOUBLE AS total_value
FROM focus_customers
WHERE by_value <= 5
