-- uses: typed_lines, rejected_lines, normalize_sku
WITH coded AS (
  SELECT
    row_id, reason, local_time, normalize_sku.code, label, price, typed_lines.amount,
    nullif(category, '') AS category, nullif(brand, '') AS brand, nullif(name, '') AS name
  FROM typed_lines JOIN normalize_sku USING (row_id) LEFT JOIN rejected_lines USING (row_id)
),
filled AS (
  SELECT
    gap.row_id, gap.reason, donor.row_id AS donor_row_id,
    if(gap.category IS NULL, donor.label, gap.label) AS category,
    coalesce(gap.brand, donor.brand) AS brand, coalesce(gap.name, donor.name) AS name,
    coalesce(gap.price, donor.price)::DOUBLE AS saleUnitPrice, gap.amount::DOUBLE AS totalAmount
  FROM (FROM coded WHERE reason IN ('no_brand', 'no_category', 'bad_price', 'no_name')) gap
  LEFT JOIN (FROM coded WHERE reason IS NULL AND code <> '' AND local_time IS NOT NULL) donor
    ON donor.code = if(gap.local_time IS NULL, NULL, gap.code)
    AND coalesce(gap.brand = donor.brand, true) AND coalesce(gap.name = donor.name, true)
  QUALIFY row_number() OVER (
    PARTITION BY gap.row_id
    ORDER BY abs(epoch_us(donor.local_time) - epoch_us(gap.local_time)), donor.row_id
  ) = 1
)
SELECT *, category || brand || name || saleUnitPrice IS NOT NULL AS recovered FROM filled
