SELECT
  file_id, min(file_id) OVER same AS first_file_id, count(*) OVER same AS copies,
  strlen(content) AS bytes
FROM csv_exports
WHERE content <> ''
WINDOW same AS (PARTITION BY content)
QUALIFY file_id > first_file_id
