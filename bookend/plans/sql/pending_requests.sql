SELECT booking_id, partition_no, record_offset, event_time, payment_uid, correlation_id, payload,
    ms AS stored_at
FROM requests WHERE outcome = 'pending'
