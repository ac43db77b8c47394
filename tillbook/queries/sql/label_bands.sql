-- uses: with_price_band
SELECT * REPLACE (format('[{}, {})', price_range, price_range + 50) AS price_range)
FROM with_price_band
