-- uses: clean_lines
WITH totals AS (
  SELECT
    category, brand, customer AS customer_display,
    coalesce(sum(amount), 0) AS spent,
    coalesce(sum(units), 0) AS bought,
    unnest(['value', 'volume']) AS ranked_by
  FROM clean_lines
  WHERE customer IS NOT NULL
  GROUP BY category, brand, customer
)
SELECT
  category, brand, ranked_by,
  row_number() OVER (
    PARTITION BY category, brand, ranked_by
    ORDER BY if(ranked_by = 'value', spent, bought) DESC, customer_display
  ) AS position,
  customer_display, spent::DOUBLE AS total_value, bought::DOUBLE AS total_units
FROM totals
QUALIFY position <= 5
