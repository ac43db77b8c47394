-- uses: price_envelope
SELECT * EXCLUDE (price_range) FROM price_envelope
