SELECT booking_id, count(*) FILTER (is_request) AS requests,
    count(DISTINCT correlation_id) FILTER (is_request) AS correlation_ids,
    count(*) FILTER (outcome = 'matched') AS confirmed,
    count(*) FILTER (outcome = 'matched' AND status = 'FAIL') AS failed,
    count(*) FILTER (outcome = 'orphan') AS orphans,
    min(record_ts) FILTER (is_request) AS first_requested_at,
    min(ms) FILTER (outcome = 'matched' AND status = 'SUCCESS') - min(ms) FILTER (is_request)
        AS ms_to_success,
    arg_max(if(outcome = 'pending', 'PENDING', coalesce(later.status, 'NONE')), turn)
        FILTER (is_request) AS current_state
FROM replayed GROUP BY booking_id HAVING bool_or(is_request)
