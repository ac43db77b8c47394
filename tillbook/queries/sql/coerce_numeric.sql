-- uses: typed_lines
SELECT
  row_id, price::DOUBLE AS saleUnitPrice, units::DOUBLE AS quantity, amount::DOUBLE AS totalAmount,
  (price::DECIMAL(38, 4) * units)::DOUBLE AS revenue
FROM typed_lines
