-- The clean lines of each registered cashier as a sheet of their own, on their store's clock.
-- uses: reportable_lines, store_times
SELECT
  billed_by AS sheet_id, number, category, brand, name, price, units, amount,
  store_time AS local_time, store_times.day_night, customer, band
FROM reportable_lines JOIN store_times USING (row_id, billed_by)
