WITH hours AS (
    SELECT *, first(earlier.is_request) OVER in_hour AS was_pending
    FROM replayed WINDOW in_hour AS (PARTITION BY booking_id, hour_no ORDER BY turn)
)
SELECT epoch_ms(hour_no * 3600000) AS hour_start, booking_id,
    if(is_response, 'delete', if(was_pending, 'update', 'insert')) AS change_kind,
    correlation_id, if(is_request, ms, NULL) AS stored_at
FROM hours WHERE later.hour_no IS DISTINCT FROM hour_no AND (is_request OR was_pending)
