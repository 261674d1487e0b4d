WITH days AS (
    SELECT utc_day AS response_day, coalesce(status, 'NONE') AS status, count(*) AS pairs,
        list(latency_ms ORDER BY latency_ms) AS waits
    FROM matches GROUP BY ALL
)
SELECT response_day, status, pairs,
    waits[(50 * pairs + 99) // 100] AS p50_ms, waits[(95 * pairs + 99) // 100] AS p95_ms,
    waits[(99 * pairs + 99) // 100] AS p99_ms, waits[-1] AS max_ms, list_avg(waits) AS mean_ms
FROM days
