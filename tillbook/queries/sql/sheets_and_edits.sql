-- Every row that holds the cells of a sale: as loaded, as edited, and in the log of edits.
-- uses: apply_line_edits
SELECT 'pos_lines' AS source, row_id AS record_id, * FROM pos_lines
UNION ALL BY NAME
SELECT 'line_edits' AS source, edit_id AS record_id, * FROM line_edits
UNION ALL BY NAME
SELECT 'edited' AS source, * FROM apply_line_edits
