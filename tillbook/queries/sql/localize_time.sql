-- uses: typed_lines
SELECT row_id, local_time, day_night FROM typed_lines
