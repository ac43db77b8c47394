-- uses: top_consumers_by_volume
SELECT * FROM top_consumers_by_volume WHERE category = 'Cosmetics'
