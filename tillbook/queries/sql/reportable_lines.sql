-- The lines of any cashier that are complete and in a reported category.
-- uses: typed_lines
SELECT
  sheet_id, row_id, billed_by, nullif(number, '') AS number, label AS category, brand, name,
  price, units, amount, instant, local_time, local_time::DATE AS day, day_night, loaded_at,
  customer, phone, CASE WHEN price >= 0 THEN floor(price)::BIGINT // 50 * 50 END AS band
FROM typed_lines
WHERE brand <> '' AND name <> '' AND price IS NOT NULL AND label IS NOT NULL
