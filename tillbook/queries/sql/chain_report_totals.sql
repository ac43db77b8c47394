-- uses: clean_lines=chain_lines, report_totals
SELECT sheet_id AS billed_by, * EXCLUDE (sheet_id) FROM report_totals
