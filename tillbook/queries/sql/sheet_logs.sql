-- uses: sheet=every_sheet, typed_lines, worksheet_headers
WITH headers AS (
  SELECT sheet_id::VARCHAR AS sheet_id, names FROM worksheet_headers
  UNION ALL
  SELECT 'pos_lines', list(column_name) FROM (DESCRIBE pos_lines)
),
checked AS (
  SELECT *, list_filter(
    ['date', 'billed_by', 'brand', 'category', 'saleUnitPrice', 'name'],
    lambda required: required NOT IN names
  ) AS lacking
  FROM headers
),
stages AS (
  SELECT
    sheet_id, row_id, date <> '' AS has_date, billed_by = 'till-1' AS own,
    own AND brand <> '' AND category <> '' AND name <> '' AND price IS NOT NULL AS complete,
    complete AND label IS NOT NULL AS clean, clean AND local_time IS NULL AS untimed
  FROM typed_lines
)
SELECT
  sheet_id AS sheet, names AS columns_found, lacking AS columns_missing, count(row_id) AS loaded,
  if(lacking = [], count(*) FILTER (own), NULL) AS after_cashier,
  if(lacking = [], count(*) FILTER (complete), NULL) AS after_null_drop,
  if(lacking = [], count(*) FILTER (clean), NULL) AS after_category,
  if(lacking = [], count(*) FILTER (untimed), NULL) AS lines_without_time,
  if(lacking = [], count(*) FILTER (untimed AND has_date), NULL) AS unreadable_dates
FROM checked LEFT JOIN stages USING (sheet_id)
GROUP BY sheet_id, names, lacking
