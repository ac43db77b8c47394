WITH numbers AS (
  SELECT regexp_extract(
    upper(regexp_replace(number, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')),
    '(?s)^(.*?)(\d{1,18})$', ['series', 'serial']
  ) AS parts
  FROM pos_lines
),
serials AS (
  SELECT DISTINCT parts.series AS series, parts.serial::BIGINT AS serial
  FROM numbers WHERE parts.serial <> ''
)
SELECT
  series, serial + 1 AS first_missing,
  lead(serial) OVER (PARTITION BY series ORDER BY serial) - 1 AS last_missing,
  last_missing - serial AS missing_bills
FROM serials
QUALIFY missing_bills > 0
