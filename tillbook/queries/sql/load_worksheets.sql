-- uses: worksheet_headers
SELECT
  sheet_id, row_no,
  nullif(cells[list_position(names, 'date')], '') AS date,
  nullif(cells[list_position(names, 'billed_by')], '') AS billed_by,
  nullif(cells[list_position(names, 'number')], '') AS number,
  nullif(cells[list_position(names, 'category')], '') AS category,
  nullif(cells[list_position(names, 'brand')], '') AS brand,
  nullif(cells[list_position(names, 'name')], '') AS name,
  nullif(cells[list_position(names, 'saleUnitPrice')], '') AS saleUnitPrice,
  nullif(cells[list_position(names, 'quantity')], '') AS quantity,
  nullif(cells[list_position(names, 'totalAmount')], '') AS totalAmount,
  nullif(cells[list_position(names, 'sku')], '') AS sku,
  nullif(cells[list_position(names, 'code')], '') AS code,
  nullif(cells[list_position(names, 'customerName')], '') AS customerName,
  nullif(cells[list_position(names, 'customerMobile')], '') AS customerMobile
FROM worksheet_rows JOIN worksheet_headers USING (sheet_id)
WHERE row_no > header_row
