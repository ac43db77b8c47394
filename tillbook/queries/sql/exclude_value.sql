-- uses: typed_lines
SELECT row_id, customer AS customer_display FROM typed_lines WHERE customer IS NOT NULL
