-- uses: typed_lines
SELECT row_id, first_name, phone, coalesce(customer, 'unknown') AS customer_display
FROM typed_lines
