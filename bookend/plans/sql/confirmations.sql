SELECT partition_no, record_offset, earlier.payment_uid AS out_key, ms AS event_time,
    earlier.correlation_id, out_payload AS payload, status
FROM matches
