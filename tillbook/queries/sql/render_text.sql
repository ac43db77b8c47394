-- uses: bills
SELECT
  regexp_replace(
    regexp_replace(number, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'),
    '^(nan|NaN|<NA>|None|NaT|inf|-inf)$', ''
  ) AS number,
  strftime(began, '%Y-%m-%d %H:%M:%S') AS date,
  rtrim(rtrim(total::VARCHAR, '0'), '.') AS totalAmount,
  time_segment
FROM bills
WHERE time_segment IS NOT NULL
