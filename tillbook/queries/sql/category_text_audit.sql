-- uses: typed_lines
SELECT
  category_text, label, len(matching_labels) AS matching_rules,
  count(*) AS lines, coalesce(sum(amount), 0)::DOUBLE AS total_sales
FROM typed_lines
WHERE category <> ''
GROUP BY ALL
