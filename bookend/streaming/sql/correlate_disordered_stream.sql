SELECT partition_no, record_offset, booking_id, status,
    if(is_late, 'late', if(lag(is_request) OVER booking, 'matched', 'orphan')) AS outcome,
    if(outcome = 'matched', lag(correlation_id) OVER booking, NULL) AS correlation_id
FROM valid_inputs WINDOW booking AS (PARTITION BY booking_id, is_late ORDER BY turn)
QUALIFY is_response
