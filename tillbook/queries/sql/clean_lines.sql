-- uses: reportable_lines
SELECT * FROM reportable_lines WHERE billed_by = 'till-1'
