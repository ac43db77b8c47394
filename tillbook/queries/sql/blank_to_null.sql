SELECT
  row_id,
  nullif(date, '') AS date,
  nullif(billed_by, '') AS billed_by,
  nullif(number, '') AS number,
  nullif(category, '') AS category,
  nullif(brand, '') AS brand,
  nullif(name, '') AS name,
  nullif(saleUnitPrice, '') AS saleUnitPrice,
  nullif(quantity, '') AS quantity,
  nullif(totalAmount, '') AS totalAmount,
  nullif(sku, '') AS sku,
  nullif(code, '') AS code,
  nullif(customerName, '') AS customerName,
  nullif(customerMobile, '') AS customerMobile,
  loaded_at
FROM pos_lines
