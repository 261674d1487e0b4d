SELECT partition_no, record_offset, booking_id, correlation_id,
    later.correlation_id AS next_correlation_id, later.ms - ms AS gap_ms,
    EXISTS (FROM requests other
            WHERE other.outcome = 'confirmed' AND other.booking_id = q.booking_id
                AND other.correlation_id = q.correlation_id) AS caller_answered
FROM requests q WHERE outcome = 'superseded'
