-- uses: store_times
SELECT row_id, billed_by, store, store_time AS local_time, day_night FROM store_times
