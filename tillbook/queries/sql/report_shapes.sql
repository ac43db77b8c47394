-- The published tables, their number of columns and the kind of lines that they need.
SELECT tab, cols::BIGINT AS cols, kind
FROM (VALUES
  ('Product_PriceRange', 6, 'sales'),
  ('Category_PriceRange', 5, 'sales'),
  ('Brand_PriceRange', 6, 'sales'),
  ('Cat_DayNight_PriceRange', 8, 'sales'),
  ('Brand_DayNight_PriceRange', 9, 'sales'),
  ('Top5_Skincare_Value', 3, 'customers'),
  ('Top5_Skincare_Volume', 3, 'customers'),
  ('Top5_Cosmetics_Value', 3, 'customers'),
  ('Top5_Cosmetics_Volume', 3, 'customers'),
  ('Time_Analysis_Summary', 4, 'bills'),
  ('Time_Analysis_Bill_Level', 4, 'bills'),
  ('Cosmetics_PriceBands', 5, 'focus')
) AS shapes (tab, cols, kind)
