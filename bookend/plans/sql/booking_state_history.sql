SELECT booking_id, row_number() OVER booking AS version_no,
    if(is_request, 'PENDING', coalesce(status, 'NONE')) AS booking_state,
    if(is_request, correlation_id, earlier.correlation_id) AS correlation_id,
    record_ts AS valid_from, lead(record_ts) OVER booking AS valid_to
FROM replayed WHERE outcome <> 'orphan' WINDOW booking AS (PARTITION BY booking_id ORDER BY turn)
