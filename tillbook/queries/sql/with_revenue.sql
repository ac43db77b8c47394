-- uses: coerce_numeric
SELECT row_id, revenue FROM coerce_numeric
