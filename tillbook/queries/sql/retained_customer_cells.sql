-- uses: sheet=sheets_and_edits, typed_lines
WITH active AS (
  SELECT DISTINCT customer, true AS stays FROM typed_lines
  WHERE source = 'edited' AND local_time::DATE >= DATE '2024-07-01'
)
SELECT DISTINCT
  source, record_id,
  if(stays, customerName, NULL) AS customerName, if(stays, customerMobile, NULL) AS customerMobile,
  stays IS NULL AND concat(typed_lines.customerName, typed_lines.customerMobile) <> '' AS erased
FROM typed_lines LEFT JOIN active USING (customer)
WHERE source <> 'edited'
