SELECT partition_no, record_offset, record_ts, key_text, event_time, payment_uid, correlation_id,
    payload
FROM requests
