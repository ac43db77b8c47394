-- Sheet 0 is the loaded one and sheet 1 the edited one.
-- uses: edited_sheet
SELECT 0 AS sheet_id, * FROM pos_lines
UNION ALL BY NAME
SELECT * FROM edited_sheet
