-- uses: typed_lines
SELECT row_id, label AS category FROM typed_lines WHERE label IS NOT NULL
