SELECT 'peek-request-source' AS tap, partition_no, record_offset, key_text AS tap_key,
    json_object('eventTime', event_time, 'paymentUID', payment_uid,
                'correlationId', correlation_id, 'payload', payload)::TEXT AS tap_value
FROM requests
UNION ALL
SELECT 'peek-request-sink', partition_no, record_offset, booking_id, out_value FROM requests
UNION ALL
SELECT 'peek-response-source', partition_no, record_offset, key_text,
    json_object('bookingRequestId', booking_request_id, 'status', status, 'payload', payload)::TEXT
FROM responses
UNION ALL
SELECT 'peek-response-sink', partition_no, record_offset, earlier.payment_uid, out_value
FROM matches
