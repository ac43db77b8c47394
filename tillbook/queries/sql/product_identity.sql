-- uses: clean_sales
WITH RECURSIVE products AS (
  SELECT
    brand, name, coalesce(sum(amount), 0) AS sales,
    row_number() OVER (ORDER BY count(*) DESC, brand, name) AS place
  FROM clean_lines
  GROUP BY brand, name
),
codes AS (
  SELECT DISTINCT place, sku
  FROM clean_sales JOIN products USING (brand, name)
  WHERE sku <> '' AND name NOT IN ('nan', 'NaN', 'None')
),
links AS (SELECT DISTINCT a.place, b.place AS other FROM codes a JOIN codes b USING (sku)),
reach (place, head) AS (
  SELECT place, place FROM products
  UNION
  SELECT other, head FROM reach JOIN links USING (place) WHERE head < other
),
families AS (SELECT place, min(head) AS head FROM reach GROUP BY place)
SELECT
  own.brand, own.name, leader.brand AS family_brand, leader.name AS family_name,
  count(*) OVER (PARTITION BY head) AS products,
  (sum(own.sales) OVER (PARTITION BY head))::DOUBLE AS family_sales
FROM products own JOIN families USING (place) JOIN products leader ON leader.place = head
