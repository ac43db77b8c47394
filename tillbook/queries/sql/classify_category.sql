-- uses: typed_lines
SELECT row_id, coalesce(label, category_text) AS category, label IS NOT NULL AS allowed
FROM typed_lines
