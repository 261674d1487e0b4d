SELECT booking_id, payment_uid, correlation_id, ms AS stored_at
FROM requests WHERE outcome = 'pending'
