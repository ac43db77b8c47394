-- Every row of the sheet, with what can be read from its cells beside them.
-- uses: sheet
WITH pieces AS (
  SELECT
    *,
    regexp_extract(
      date,
      '^[\t-\r ]*(\d{4}-\d\d-\d\d)'
        || '(?:[T ]((?:[01]\d|2[0-3]):\d\d)(:[0-5]\d(?:\.\d+)?)?(Z|[+-]\d\d:\d\d)?)?[\t-\r ]*$',
      ['day', 'clock', 'seconds', 'zone']
    ) AS iso,
    list_transform([saleUnitPrice, quantity, totalAmount], lambda cell: TRY_CAST(
      regexp_extract(cell, '^[\t-\r ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\t-\r ]*$', 1)
      AS DECIMAL(18, 4)
    )) AS numbers,
    list_transform([category, sku, code, customerMobile], lambda cell: regexp_replace(
      nullif(cell, ''), '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'
    )) AS trimmed,
    regexp_replace(customerName, '[^A-Za-z\t-\r\x{85}\p{Z}]', '', 'g') AS name_letters
  FROM sheet
),
values_read AS (
  SELECT
    * EXCLUDE (iso, numbers, trimmed, name_letters),
    TRY_CAST(
      nullif(iso.day, '') || ' ' || coalesce(nullif(iso.clock, ''), '00:00')
        || coalesce(nullif(left(iso.seconds, 10), ''), ':00') || coalesce(nullif(iso.zone, ''), 'Z')
      AS TIMESTAMPTZ
    ) AS instant,
    numbers[1] AS price, numbers[2] AS units, numbers[3] AS amount,
    -- Unicode keeps the dot when it lower-cases a dotted capital I; lower() alone would drop it.
    lower(replace(trimmed[1], chr(304), 'i' || chr(775))) AS category_text,
    string_split(category_text, chr(10))[1] AS searched,
    trimmed[2] AS sku_text, trimmed[3] AS code_text,
    CASE WHEN trimmed[4] NOT IN ('', 'nan', 'None') THEN trimmed[4] END AS phone,
    nullif(nullif(lower(regexp_extract(name_letters, '[A-Za-z]+')), ''), 'nan') AS first_name
  FROM pieces
),
classified AS (
  SELECT
    *,
    timezone('Asia/Kolkata', instant) AS local_time,
    nullif(nullif(concat_ws(' - ', first_name, phone), ''), 'unknown') AS customer,
    list_filter([
      CASE WHEN regexp_matches(searched, 'jewel') THEN 'Jewellery' END,
      CASE WHEN regexp_matches(searched, 'bag') THEN 'Bags' END,
      CASE WHEN regexp_matches(searched, 'cosmetic|makeup') THEN 'Cosmetics' END,
      CASE WHEN regexp_matches(searched, 'skin') THEN 'Skincare' END,
      CASE WHEN regexp_matches(searched, 'f&b|food|beverage') THEN 'Beverages' END,
      CASE WHEN regexp_matches(searched, 'live.*menu') THEN 'Live Menu' END,
      CASE WHEN regexp_matches(searched, 'snack') THEN 'Snack Spot' END,
      CASE WHEN regexp_matches(searched, 'frag') THEN 'Fragrances' END,
      CASE WHEN regexp_matches(searched, 'style') THEN 'Style Studio' END,
      CASE WHEN regexp_matches(searched, 'croch') THEN 'Crochet' END,
      CASE WHEN regexp_matches(searched, 'tedd') THEN 'Teddy' END
    ], lambda label: label IS NOT NULL) AS matching_labels
  FROM values_read
)
SELECT
  *,
  matching_labels[1] AS label,
  CASE
    WHEN hour(local_time) BETWEEN 9 AND 18 THEN 'DAY'
    WHEN hour(local_time) NOT BETWEEN 6 AND 8 THEN 'NIGHT'
    ELSE 'OTHER'
  END AS day_night
FROM classified
