-- Edits are counted on code points; the built-in edit distance would count bytes.
-- uses: clean_lines
WITH RECURSIVE brands AS (
  SELECT
    brand, count(*) AS lines,
    lower(regexp_replace(brand, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')) AS spelling
  FROM clean_lines
  GROUP BY brand
),
weights AS (
  SELECT spelling AS text, length(spelling) AS letters, sum(lines) AS weight
  FROM brands WHERE length(spelling) >= 5 GROUP BY spelling
),
parents AS (
  SELECT a.text AS child, first(b.text ORDER BY b.weight DESC, b.text) AS parent
  FROM weights a JOIN weights b ON b.weight >= 5 * a.weight AND abs(a.letters - b.letters) <= 1
  WHERE list_bool_or(list_transform(
    range(greatest(a.letters, b.letters)),
    lambda same: left(a.text, same) = left(b.text, same)
      AND right(a.text, greatest(a.letters, b.letters) - same - 1)
        = right(b.text, greatest(a.letters, b.letters) - same - 1)
  ))
  GROUP BY a.text
),
ancestors (spelling, ancestor, steps) AS (
  SELECT DISTINCT spelling, spelling, 0 FROM brands
  UNION ALL
  SELECT spelling, parent, steps + 1 FROM ancestors JOIN parents ON child = ancestor
)
SELECT brand, spelling, arg_max(ancestor, steps) AS canonical, lines
FROM brands JOIN ancestors USING (spelling)
GROUP BY brand, spelling, lines
