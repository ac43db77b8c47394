-- uses: sheet=edited_sheet, product_price_range
SELECT * FROM product_price_range
