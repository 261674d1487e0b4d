SELECT partition_no, record_offset, booking_id AS out_key, booking_id AS booking_request_id,
    out_payload AS payload
FROM requests
