-- Every version of every row as one sheet, with the instants between which it was in force.
SELECT
  0 AS sheet_id, * EXCLUDE (edited_at, edit_kind),
  coalesce(edited_at, loaded_at) AS valid_from,
  lead(edited_at) OVER (PARTITION BY row_id ORDER BY edited_at NULLS FIRST, edit_id) AS valid_to
FROM (
  FROM pos_lines
  UNION BY NAME
  FROM line_edits WHERE edit_kind IN ('insert', 'update', 'delete')
)
QUALIFY edit_kind IS DISTINCT FROM 'delete' AND (valid_from < valid_to) IS NOT FALSE
