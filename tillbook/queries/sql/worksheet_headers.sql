SELECT
  sheet_id, min(row_no) AS header_row, count(*) - 1 AS data_rows,
  list_transform(
    arg_min(cells, row_no),
    lambda cell:
      regexp_replace(coalesce(cell, ''), '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')
  ) AS names
FROM worksheet_rows
GROUP BY sheet_id
