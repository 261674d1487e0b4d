SELECT partition_no, record_offset, earlier.payment_uid AS out_key, ms AS event_time,
    earlier.correlation_id, status, trace, out_value
FROM matches
