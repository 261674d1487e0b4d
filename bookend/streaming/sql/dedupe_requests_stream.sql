SELECT partition_no, record_offset, record_ts, booking_id, correlation_id
FROM requests q
WHERE NOT EXISTS (FROM requests other
                  WHERE other.booking_id = q.booking_id AND other.correlation_id = q.correlation_id
                      AND q.correlation_id <> '' AND other.turn < q.turn
                      AND q.ms - other.ms <= 3600000)
