WITH steps AS (
    SELECT producer, coalesce(later.ms, now_ms) - ms AS wait, count(*) AS waits,
        count(*) FILTER (outcome = 'confirmed') AS answers
    FROM requests GROUP BY ALL
),
horizons AS (
    SELECT *, sum(waits) OVER (PARTITION BY producer ORDER BY wait DESC) AS at_risk,
        unnest([100, 1000, 10000, 60000, 300000, 3600000, 86400000])::BIGINT AS horizon_ms
    FROM steps
)
SELECT producer, horizon_ms,
    sum(if(wait <= horizon_ms, answers, 0))::BIGINT AS answered,
    sum(if(wait > horizon_ms, waits, 0))::BIGINT AS still_waiting,
    product(if(wait <= horizon_ms, 1 - answers / at_risk, 1)) AS unanswered_chance
FROM horizons GROUP BY ALL
