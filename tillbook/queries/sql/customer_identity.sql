-- uses: clean_lines
WITH RECURSIVE known AS (
  SELECT *, nullif(regexp_extract(regexp_replace(phone, '\D', '', 'g'), '\d{7,}'), '') AS digits
  FROM clean_lines
  WHERE customer IS NOT NULL
),
seen AS (SELECT DISTINCT number, day, digits FROM known WHERE digits IS NOT NULL),
links AS (SELECT DISTINCT a.digits, b.digits AS other FROM seen a JOIN seen b USING (number, day)),
reach (digits, person) AS (
  SELECT digits, min(customer) FROM known WHERE digits IS NOT NULL GROUP BY digits
  UNION
  SELECT other, person FROM reach JOIN links USING (digits)
),
people AS (SELECT digits, min(person) AS first_label FROM reach GROUP BY digits)
SELECT
  customer AS customer_display, coalesce(first_label, customer) AS person,
  count(*) OVER (PARTITION BY person) AS labels,
  coalesce(sum(sum(amount)) OVER (PARTITION BY person), 0)::DOUBLE AS person_sales
FROM known LEFT JOIN people USING (digits)
GROUP BY customer, first_label
