SELECT topic, partition_no, max(record_offset) + 1 AS next_offset, count(*) AS deliveries
FROM (FROM posting_requests UNION ALL FROM booking_responses) GROUP BY ALL
