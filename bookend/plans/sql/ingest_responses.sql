SELECT partition_no, record_offset, record_ts, booking_id, booking_request_id, status, payload
FROM responses
