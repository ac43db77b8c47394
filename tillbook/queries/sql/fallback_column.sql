-- uses: clean_lines
SELECT row_id, nullif(if(count(nullif(sku, '')) OVER () > 0, sku, code), '') AS sku
FROM sheet SEMI JOIN clean_lines USING (row_id)
