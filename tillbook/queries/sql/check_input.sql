-- uses: sheet=all_worksheets, clean_lines, report_shapes
SELECT sheet_id, report, reason IS NULL AS runnable, reason
FROM (
  SELECT
    sheet_id, tab AS report,
    CASE
      WHEN data_rows = 0 THEN 'empty'
      WHEN 'date' NOT IN names THEN 'missing:date'
      WHEN 'billed_by' NOT IN names THEN 'missing:billed_by'
      WHEN 'brand' NOT IN names THEN 'missing:brand'
      WHEN 'category' NOT IN names THEN 'missing:category'
      WHEN 'saleUnitPrice' NOT IN names THEN 'missing:saleUnitPrice'
      WHEN 'name' NOT IN names THEN 'missing:name'
      WHEN sheet_id NOT IN (SELECT sheet_id FROM clean_lines) THEN 'no_clean_lines'
      WHEN 'totalAmount' NOT IN names THEN 'missing:totalAmount'
      WHEN kind <> 'bills' AND 'quantity' NOT IN names THEN 'missing:quantity'
      WHEN kind = 'bills' AND 'number' NOT IN names THEN 'missing:number'
      WHEN kind IN ('customers', 'focus') AND sheet_id NOT IN (
        SELECT sheet_id FROM clean_lines WHERE category IN ('Skincare', 'Cosmetics')
      ) THEN 'no_focus_lines'
      WHEN kind = 'customers' AND 'customerName' NOT IN names THEN 'missing:customerName'
      WHEN kind = 'customers' AND 'customerMobile' NOT IN names THEN 'missing:customerMobile'
    END AS reason
  FROM worksheet_headers, report_shapes
)
