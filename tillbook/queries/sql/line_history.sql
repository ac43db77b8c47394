-- uses: line_versions
SELECT
  row_id, edit_id,
  timezone('Asia/Kolkata', valid_from) AS valid_from,
  timezone('Asia/Kolkata', valid_to) AS valid_to,
  * EXCLUDE (sheet_id, row_id, edit_id, loaded_at, valid_from, valid_to)
FROM line_versions
