SELECT partition_no, record_offset, key_text, booking_request_id AS body_id,
    coalesce(key_text IN (SELECT booking_id FROM requests), false) AS key_known,
    coalesce(booking_request_id IN (SELECT booking_id FROM requests), false) AS body_known,
    outcome = 'matched' AS caused_confirmation
FROM responses WHERE key_text IS DISTINCT FROM booking_request_id
