SELECT partition_no, record_offset, record_ts, booking_id, status, outcome,
    earlier.payment_uid, earlier.correlation_id
FROM responses
