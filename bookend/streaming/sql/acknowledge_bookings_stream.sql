SELECT partition_no, record_offset, record_ts, booking_request_id AS out_key,
    json_object('bookingRequestId', booking_request_id, 'status', 'SUCCESS',
                'payload', 'Successfully booked')::TEXT AS out_value
FROM sent_bookings WHERE reason IS NULL
