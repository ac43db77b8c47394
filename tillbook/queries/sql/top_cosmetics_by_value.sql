-- uses: top_consumers_by_value
SELECT * FROM top_consumers_by_value WHERE category = 'Cosmetics'
