SELECT booking_id, ms AS event_time, payment_uid, correlation_id,
    'Posting complted for ' || coalesce(payment_uid, 'null') AS payload, 'SUCCESS' AS status
FROM requests QUALIFY turn = max(turn) OVER (PARTITION BY booking_id, ms)
