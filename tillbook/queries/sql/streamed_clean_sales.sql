-- uses: clean_sales
SELECT * EXCLUDE (billed_by, sku, code, customerName, customerMobile, loaded_at) FROM clean_sales
