WITH gaps AS (
    SELECT *, ms - lag(ms) OVER (PARTITION BY booking_id ORDER BY turn) AS gap FROM requests
),
bursts AS (
    SELECT *, count(*) FILTER (gap > 300000) OVER (PARTITION BY booking_id ORDER BY turn) AS burst
    FROM gaps
)
SELECT booking_id, min(record_ts) AS started_at, max(record_ts) AS ended_at, count(*) AS requests,
    count(DISTINCT correlation_id) AS correlation_ids
FROM bursts GROUP BY booking_id, burst HAVING count(*) >= 3
