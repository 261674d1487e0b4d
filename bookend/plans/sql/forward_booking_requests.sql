SELECT partition_no, record_offset, record_ts, booking_id AS out_key, out_payload AS payload,
    out_value
FROM requests
