WITH bad_hours AS (
    SELECT hour_no, hour_no - row_number() OVER (ORDER BY hour_no) AS incident
    FROM responses GROUP BY hour_no
    HAVING count(*) FILTER (status = 'FAIL') * 10 >= greatest(20, count(*) * 3)
),
answers AS (
    SELECT *, max(ms) FILTER (status = 'SUCCESS') OVER (PARTITION BY booking_id) > ms AS recovers
    FROM responses
),
in_incidents AS (
    SELECT *,
        bool_or(status = 'FAIL' AND recovers IS NOT TRUE) OVER (PARTITION BY incident, booking_id)
            AS is_lost
    FROM answers JOIN bad_hours USING (hour_no)
)
SELECT epoch_ms(min(hour_no) * 3600000) AS started_at,
    epoch_ms((max(hour_no) + 1) * 3600000) AS ended_at,
    count(*) AS responses, count(*) FILTER (status = 'FAIL') AS failures,
    count(DISTINCT booking_id) FILTER (status = 'FAIL') AS bookings_hit,
    count(DISTINCT booking_id) FILTER (is_lost) AS not_recovered
FROM in_incidents GROUP BY incident
