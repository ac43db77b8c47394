-- uses: reportable_lines, store_times
WITH store_bills AS (
  SELECT store, arg_min(t.day_night, sold_at) AS began, coalesce(sum(amount), 0) AS total
  FROM store_times t JOIN reportable_lines USING (row_id, billed_by)
  WHERE store IS NOT NULL AND number IS NOT NULL
  GROUP BY store, billed_by, number
)
SELECT
  store, if(began = 'DAY', '09AM-07PM', '07PM-06AM') AS time_segment,
  count(*) AS transactions,
  sum(total)::DOUBLE AS total_sales,
  total_sales / transactions AS avg_order_value,
  (sum(sum(total)) OVER (PARTITION BY began))::DOUBLE / sum(count(*)) OVER (PARTITION BY began)
    AS chain_avg_order_value
FROM store_bills
WHERE began <> 'OTHER'
GROUP BY store, began
