-- The sales sheet as first loaded.
SELECT 0 AS sheet_id, * FROM pos_lines
