-- uses: sheet=all_worksheets, clean_lines
SELECT
  sheet_id, row_id AS row_no, sku_source,
  ltrim(regexp_replace(
    CASE sku_source
      WHEN 'code' THEN coalesce(code_text, '')
      WHEN 'sku' THEN coalesce(sku_text, '')
    END,
    '\.0$', ''
  ), '0') AS sku
FROM (
  SELECT
    sheet_id, row_id, sku_text, code_text,
    CASE
      WHEN 'code' IN names AND count(sku) OVER (PARTITION BY sheet_id) = 0 THEN 'code'
      WHEN 'sku' IN names THEN 'sku'
    END AS sku_source
  FROM typed_lines
  SEMI JOIN clean_lines USING (sheet_id, row_id)
  JOIN worksheet_headers USING (sheet_id)
  WHERE list_has_all(names, ['date', 'billed_by', 'brand', 'category', 'saleUnitPrice', 'name'])
)
