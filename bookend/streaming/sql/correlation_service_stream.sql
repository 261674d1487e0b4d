SELECT 'posting.booking.request' AS out_topic, partition_no, record_offset, record_ts,
    booking_id AS out_key, out_value, trace
FROM requests
UNION ALL
SELECT 'posting.orchestrator.response', partition_no, record_offset, record_ts,
    earlier.payment_uid, out_value, trace
FROM matches
