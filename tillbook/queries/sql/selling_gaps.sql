-- uses: clean_lines
WITH sold AS (FROM clean_lines WHERE units > 0 AND year(day) = 2024),
products AS (
  SELECT
    category, brand, name, count(DISTINCT day) AS selling_days,
    DATE '2025-01-01' - min(day) AS listed_days, coalesce(sum(amount), 0) AS sales
  FROM sold GROUP BY ALL
),
pauses AS (
  SELECT *, lead(day) OVER (PARTITION BY category, brand, name ORDER BY day) AS resumed_on
  FROM (SELECT DISTINCT category, brand, name, day FROM sold)
)
SELECT
  category, brand, name, day AS last_sold, resumed_on,
  coalesce(resumed_on, DATE '2025-01-01') - day - 1 AS idle_days,
  sales::DOUBLE / (listed_days - idle_days) * idle_days AS lost_sales
FROM pauses JOIN products USING (category, brand, name)
WHERE selling_days >= 10 AND idle_days * selling_days >= 10 * (listed_days - idle_days)
