-- uses: typed_lines
SELECT
  row_id,
  coalesce(ltrim(regexp_replace(sku_text, '\.0$', ''), '0'), '') AS sku,
  coalesce(ltrim(regexp_replace(code_text, '\.0$', ''), '0'), '') AS code
FROM typed_lines
