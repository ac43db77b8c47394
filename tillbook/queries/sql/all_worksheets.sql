-- uses: load_worksheets
SELECT * EXCLUDE (row_no), row_no AS row_id, NULL::TIMESTAMPTZ AS loaded_at FROM load_worksheets
