-- uses: sheet=both_sheets, report_totals
SELECT
  tab, '2025-01-02 00:30:00' AS run_at,
  loaded."rows" AS rows_before, edited."rows" AS rows_after,
  loaded.total AS total_before, edited.total AS total_after
FROM (SELECT * FROM report_totals WHERE sheet_id = 1) edited
LEFT JOIN (SELECT * FROM report_totals WHERE sheet_id = 0) loaded USING (tab)
