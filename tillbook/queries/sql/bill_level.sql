-- uses: bills
SELECT
  number, strftime(began, '%Y-%m-%d %H:%M:%S') AS date, total::DOUBLE AS totalAmount, time_segment
FROM bills
WHERE time_segment IS NOT NULL
