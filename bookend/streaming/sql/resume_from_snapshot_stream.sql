SELECT partition_no, record_offset, r.booking_id, status,
    if(outcome = 'matched', 'log', if(s.booking_id IS NULL, 'none', 'snapshot')) AS matched_from,
    if(outcome = 'matched', earlier.payment_uid, s.payment_uid) AS payment_uid,
    if(outcome = 'matched', earlier.correlation_id, s.correlation_id) AS correlation_id
FROM responses r LEFT JOIN pending_snapshot s ON s.booking_id = r.booking_id AND earlier IS NULL
