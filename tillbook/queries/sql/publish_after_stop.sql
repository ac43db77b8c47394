-- uses: report_totals
SELECT tab, "rows", "rows" AS manifest_rows, total FROM report_totals
