-- Rows and control total of each report that the clean lines of each sheet can feed.
-- uses: clean_lines, focus_customers, bills, report_shapes
WITH banded AS (SELECT * FROM clean_lines WHERE band IS NOT NULL),
compared AS (SELECT * FROM banded WHERE day_night <> 'OTHER'),
kept_bills AS (SELECT * FROM bills WHERE time_segment IS NOT NULL),
found (sheet_id, tab, row_count, total) AS (
  SELECT sheet_id, 'Product_PriceRange', count(DISTINCT (category, brand, name)), sum(amount)
  FROM clean_lines GROUP BY sheet_id
  UNION ALL
  SELECT sheet_id, 'Category_PriceRange', count(DISTINCT (category, band)), sum(amount)
  FROM banded GROUP BY sheet_id
  UNION ALL
  SELECT sheet_id, 'Brand_PriceRange', count(DISTINCT (category, brand, band)), sum(amount)
  FROM banded GROUP BY sheet_id
  UNION ALL
  SELECT sheet_id, 'Cat_DayNight_PriceRange', count(DISTINCT (category, band)), sum(amount)
  FROM compared GROUP BY sheet_id
  UNION ALL
  SELECT sheet_id, 'Brand_DayNight_PriceRange', count(DISTINCT (category, brand, band)), sum(amount)
  FROM compared GROUP BY sheet_id
  UNION ALL
  SELECT sheet_id, 'Top5_' || category || '_Value', count(*), sum(spent)
  FROM focus_customers WHERE by_value <= 5 GROUP BY sheet_id, category
  UNION ALL
  SELECT sheet_id, 'Top5_' || category || '_Volume', count(*), sum(bought)
  FROM focus_customers WHERE by_volume <= 5 GROUP BY sheet_id, category
  UNION ALL
  SELECT sheet_id, 'Time_Analysis_Summary', count(DISTINCT time_segment), sum(total)
  FROM kept_bills GROUP BY sheet_id
  UNION ALL
  SELECT sheet_id, 'Time_Analysis_Bill_Level', count(*), sum(total)
  FROM kept_bills GROUP BY sheet_id
  UNION ALL
  SELECT sheet_id, 'Cosmetics_PriceBands', count(DISTINCT (category, band // 100)), sum(amount)
  FROM banded WHERE category IN ('Skincare', 'Cosmetics') GROUP BY sheet_id
),
sheets AS (
  SELECT sheet_id, bool_or(category IN ('Skincare', 'Cosmetics')) AS has_focus
  FROM clean_lines GROUP BY sheet_id
)
SELECT sheet_id, tab, coalesce(row_count, 0) AS "rows", cols, coalesce(total, 0)::DOUBLE AS total
FROM sheets
JOIN report_shapes ON has_focus OR kind IN ('sales', 'bills')
LEFT JOIN found USING (sheet_id, tab)
