SELECT * FROM pos_lines WHERE billed_by = 'till-1'
