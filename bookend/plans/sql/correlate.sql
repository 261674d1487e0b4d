SELECT partition_no AS response_partition, record_offset AS response_offset,
    earlier.partition_no AS request_partition, earlier.record_offset AS request_offset,
    booking_id, earlier.payment_uid, earlier.correlation_id, status,
    earlier.record_ts AS requested_at, record_ts AS responded_at, latency_ms
FROM matches
