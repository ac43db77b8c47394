-- uses: apply_line_edits
SELECT 1 AS sheet_id, * EXCLUDE (edit_id), NULL::TIMESTAMPTZ AS loaded_at FROM apply_line_edits
