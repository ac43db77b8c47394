-- uses: typed_lines
WITH cells AS (
  SELECT
    column_name, nullif(cell, '') AS cell,
    CASE column_name
      WHEN 'date' THEN instant IS NULL
      WHEN 'category' THEN label IS NULL
      WHEN 'saleUnitPrice' THEN price IS NULL
      WHEN 'quantity' THEN units IS NULL
      WHEN 'totalAmount' THEN amount IS NULL
    END AS is_unreadable
  FROM typed_lines UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
    date, billed_by, number, category, brand, name, saleUnitPrice, quantity, totalAmount,
    sku, code, customerName, customerMobile
  ))
)
SELECT
  column_name,
  count(*) - count(cell) AS missing,
  count(cell) AS present,
  count(*) FILTER (regexp_matches(cell, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$')) AS padded,
  count(DISTINCT cell) AS distinct_values,
  max(length(cell)) AS max_length,
  CASE WHEN count(is_unreadable) > 0 THEN count(cell) FILTER (is_unreadable) END AS unreadable
FROM cells
GROUP BY column_name
