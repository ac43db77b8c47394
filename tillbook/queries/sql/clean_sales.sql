-- uses: clean_lines, normalize_sku
SELECT
  row_id, c.local_time AS date, c.billed_by, c.number, c.category, c.brand, c.name,
  c.price::DOUBLE AS saleUnitPrice, c.units::DOUBLE AS quantity, c.amount::DOUBLE AS totalAmount,
  CASE WHEN count(nullif(s.sku, '')) OVER () > 0 THEN n.sku ELSE n.code END AS sku,
  nullif(s.code, '') AS code,
  nullif(s.customerName, '') AS customerName,
  nullif(s.customerMobile, '') AS customerMobile,
  c.loaded_at,
  (c.price::DECIMAL(38, 4) * c.units)::DOUBLE AS revenue,
  c.band AS price_range,
  c.day_night
FROM clean_lines c JOIN sheet s USING (row_id) JOIN normalize_sku n USING (row_id)
