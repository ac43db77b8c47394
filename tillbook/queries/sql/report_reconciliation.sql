-- uses: bills
SELECT
  category,
  coalesce(sum(amount), 0)::DOUBLE AS product_sales,
  coalesce(sum(amount) FILTER (price >= 0), 0)::DOUBLE AS band_sales,
  coalesce(sum(amount) FILTER (price >= 0 AND day_night <> 'OTHER'), 0)::DOUBLE AS day_night_sales,
  coalesce(sum(amount) FILTER (time_segment IS NOT NULL), 0)::DOUBLE AS bill_sales,
  coalesce(sum(amount) FILTER (price < 0), 0)::DOUBLE AS negative_price_sales,
  coalesce(sum(amount) FILTER (price >= 0 AND day_night = 'OTHER'), 0)::DOUBLE
    AS other_daypart_sales,
  coalesce(sum(amount) FILTER (number IS NULL), 0)::DOUBLE AS no_number_sales,
  coalesce(sum(amount) FILTER (number IS NOT NULL AND time_segment IS NULL), 0)::DOUBLE
    AS dropped_bill_sales
FROM clean_lines LEFT JOIN bills USING (number)
GROUP BY category
