-- uses: clean_lines
SELECT
  min(row_id) AS first_row_id, max(row_id) AS last_row_id, count(*) AS copies,
  (coalesce(min(amount), 0)::DECIMAL(38, 4) * (copies - 1))::DOUBLE AS extra_sales,
  (coalesce(min(units), 0)::DECIMAL(38, 4) * (copies - 1))::DOUBLE AS extra_units
FROM typed_lines SEMI JOIN clean_lines USING (row_id)
GROUP BY list_transform(
  [
    date, billed_by, number, category, brand, name, saleUnitPrice, quantity, totalAmount,
    sku, code, customerName, customerMobile
  ],
  lambda cell: coalesce(cell, '')
)
HAVING copies > 1
