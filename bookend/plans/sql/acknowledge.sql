SELECT partition_no, record_offset, booking_request_id AS out_key, booking_request_id,
    'SUCCESS' AS status, 'Successfully booked' AS payload
FROM sent_bookings WHERE reason IS NULL
