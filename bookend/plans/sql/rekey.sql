SELECT partition_no, record_offset, key_text AS in_key, booking_id AS out_key FROM requests
