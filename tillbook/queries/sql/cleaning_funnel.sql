-- uses: clean_lines
SELECT
  count(*) AS loaded,
  count(*) FILTER (billed_by = 'till-1') AS after_cashier,
  count(*) FILTER (
    billed_by = 'till-1' AND brand <> '' AND category <> '' AND name <> '' AND price IS NOT NULL
  ) AS after_null_drop,
  (SELECT count(*) FROM clean_lines) AS after_category
FROM typed_lines
