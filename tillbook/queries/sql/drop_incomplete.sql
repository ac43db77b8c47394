-- uses: typed_lines
SELECT row_id, brand, category, price::DOUBLE AS saleUnitPrice, name
FROM typed_lines
WHERE brand <> '' AND category <> '' AND price IS NOT NULL AND name <> ''
