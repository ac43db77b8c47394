-- uses: typed_lines
SELECT row_id, first_name FROM typed_lines
