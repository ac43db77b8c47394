-- uses: typed_lines
WITH rules AS (
  SELECT
    *,
    '(?s)' || replace(replace(regexp_escape(pattern), '\|', '|'), '\.\*', '.*') AS expression
  FROM category_rules
),
verdicts AS (
  SELECT rule_set, searched, CASE WHEN allowed THEN label END AS verdict
  FROM (SELECT DISTINCT searched FROM typed_lines)
  JOIN rules ON regexp_matches(searched, expression)
  QUALIFY row_number() OVER (
    PARTITION BY rule_set, searched ORDER BY priority NULLS LAST, rule_id
  ) = 1
),
trials AS (SELECT * FROM typed_lines, (SELECT DISTINCT rule_set FROM rules))
SELECT
  rule_set,
  coalesce(label, '(dropped)') AS current_label,
  coalesce(verdict, '(dropped)') AS draft_label,
  count(*) AS lines,
  coalesce(sum(amount), 0)::DOUBLE AS total_sales
FROM trials LEFT JOIN verdicts USING (rule_set, searched)
GROUP BY ALL
