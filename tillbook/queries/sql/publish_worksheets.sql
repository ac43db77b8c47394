-- uses: check_input, report_totals
SELECT totals.*
FROM report_totals totals
JOIN check_input checked ON checked.sheet_id = totals.sheet_id AND report = tab AND runnable
