-- uses: typed_lines
SELECT
  row_id, price::DOUBLE AS saleUnitPrice,
  CASE WHEN price >= 0 THEN floor(price)::BIGINT // 50 * 50 END AS price_range
FROM typed_lines
