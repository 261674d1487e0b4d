WITH steps AS (
    SELECT booking_id, turn, ms, if(is_request, 'REQUEST', coalesce(status, 'NONE')) AS step
    FROM replayed
    UNION ALL SELECT booking_id, max(turn) + 1, NULL, 'END' FROM replayed GROUP BY booking_id
),
moves AS (
    SELECT booking_id, lag(step, 1, 'START') OVER booking AS from_step, step AS to_step,
        ms - lag(ms) OVER booking AS gap
    FROM steps WHERE booking_id IS NOT NULL
    WINDOW booking AS (PARTITION BY booking_id ORDER BY turn)
)
SELECT from_step, to_step, count(*) AS transitions, count(DISTINCT booking_id) AS bookings,
    count(*) / sum(count(*)) OVER (PARTITION BY from_step) AS step_share, avg(gap) AS mean_gap_ms
FROM moves GROUP BY from_step, to_step
