WITH runs AS (
    SELECT booking_id, turn, ms, outcome, later.status = 'SUCCESS' AS succeeded,
        count(*) FILTER (succeeded) OVER (PARTITION BY booking_id ORDER BY turn DESC) AS run
    FROM requests
),
attempts AS (
    SELECT succeeded, row_number() OVER in_run AS attempt_no, ms - lag(ms) OVER in_run AS backoff,
        lag(if(outcome = 'confirmed', 'failed', 'unanswered'), 1, 'first') OVER in_run
            AS prior_result
    FROM runs WINDOW in_run AS (PARTITION BY booking_id, run ORDER BY turn)
)
SELECT attempt_no, prior_result, count(*) AS requests, count(*) FILTER (succeeded) AS successes,
    successes / count(*) AS success_share, avg(backoff) AS mean_backoff_ms
FROM attempts GROUP BY attempt_no, prior_result
