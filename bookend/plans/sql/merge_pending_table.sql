SELECT booking_id, event_time, payment_uid, correlation_id, payload, ms AS stored_at,
    'log' AS origin
FROM requests WHERE outcome = 'pending'
UNION ALL
SELECT *, 'snapshot' FROM pending_snapshot ANTI JOIN replayed USING (booking_id)
