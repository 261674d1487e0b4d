SELECT r.partition_no AS response_partition, r.record_offset AS response_offset,
    q.partition_no AS request_partition, q.record_offset AS request_offset,
    q.booking_id, q.correlation_id, r.status, q.ms - r.ms AS early_ms
FROM responses r JOIN requests q ON q.turn = r.later.turn
WHERE r.outcome = 'orphan' AND q.outcome <> 'confirmed' AND early_ms <= 10000
