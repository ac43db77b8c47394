-- The sales sheet and all worksheets, each under its name in the logs.
-- uses: all_worksheets
SELECT * REPLACE (sheet_id::VARCHAR AS sheet_id) FROM all_worksheets
UNION ALL BY NAME
SELECT 'pos_lines' AS sheet_id, * FROM pos_lines
