WITH owned AS (
    SELECT *, max(if(is_request, turn, NULL)) OVER (PARTITION BY booking_id ORDER BY turn) AS asked
    FROM replayed
)
SELECT m.partition_no, m.record_offset, m.booking_id, m.earlier.correlation_id,
    m.status AS confirmed_status, extra_responses, extra_successes, extra_failures,
    CASE WHEN extra_successes + if(m.status = 'SUCCESS', 1, 0) >= 2 THEN 'double_booked'
         WHEN extra_successes > 0 THEN 'hidden_success'
         WHEN m.status = 'SUCCESS' AND extra_failures > 0 THEN 'contradicted'
         ELSE 'harmless' END AS finding
FROM matches m
JOIN (SELECT asked, count(*) AS extra_responses,
          count(*) FILTER (status = 'SUCCESS') AS extra_successes,
          count(*) FILTER (status = 'FAIL') AS extra_failures
      FROM owned WHERE outcome = 'orphan' GROUP BY ALL) ON asked = m.earlier.turn
