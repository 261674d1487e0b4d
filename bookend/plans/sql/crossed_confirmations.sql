SELECT m.partition_no, m.record_offset, m.booking_id,
    m.earlier.correlation_id AS confirmed_correlation_id,
    q.booking_id AS intended_booking_id, q.correlation_id AS intended_correlation_id
FROM matches m ASOF LEFT JOIN requests q ON m.trace = q.trace AND m.turn > q.turn
WHERE m.trace <> m.earlier.trace
