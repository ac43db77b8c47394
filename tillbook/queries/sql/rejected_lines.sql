-- uses: typed_lines
SELECT
  row_id,
  CASE
    WHEN billed_by IS DISTINCT FROM 'till-1' THEN 'other_cashier'
    WHEN coalesce(brand, '') = '' THEN 'no_brand'
    WHEN coalesce(category, '') = '' THEN 'no_category'
    WHEN price IS NULL THEN 'bad_price'
    WHEN coalesce(name, '') = '' THEN 'no_name'
    WHEN label IS NULL THEN 'unlisted_category'
  END AS reason,
  amount::DOUBLE AS amount
FROM typed_lines
WHERE reason IS NOT NULL
