SELECT q.partition_no AS request_partition, q.record_offset AS request_offset,
    coalesce(r.partition_no, -1) AS response_partition,
    coalesce(r.record_offset, -1) AS response_offset,
    q.trace, r.status, r.ms - q.ms AS latency_ms
FROM requests q LEFT JOIN responses r ON r.trace = q.trace AND r.ms BETWEEN q.ms AND q.ms + 300000
WHERE q.trace IS NOT NULL
