-- uses: attach_top_band
SELECT category, day_night, top_price_range, max(total_sales) AS band_sales, count(*) AS bands
FROM attach_top_band
GROUP BY category, day_night, top_price_range
