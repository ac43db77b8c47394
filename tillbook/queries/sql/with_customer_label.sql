-- uses: clean_lines
SELECT row_id, coalesce(customer, 'unknown') AS customer_display FROM clean_lines
