-- uses: brand_bands
SELECT * EXCLUDE (sheet_id, band, exact_sales, exact_units) FROM brand_bands
