WITH winners AS (
  SELECT * FROM line_edits
  WHERE edit_kind IN ('insert', 'update', 'delete')
  QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY edited_at DESC, edit_id DESC) = 1
)
SELECT * EXCLUDE (loaded_at), NULL::BIGINT AS edit_id
FROM pos_lines
WHERE row_id NOT IN (SELECT row_id FROM winners)
UNION ALL BY NAME
SELECT * EXCLUDE (edited_at, edit_kind) FROM winners WHERE edit_kind <> 'delete'
