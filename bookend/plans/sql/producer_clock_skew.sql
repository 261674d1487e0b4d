WITH callers AS (
    SELECT producer, count(*) AS requests, count(*) - count(event_time) AS missing_time,
        count(*) FILTER (abs(skew) > 86400000) AS implausible,
        list(skew ORDER BY skew) FILTER (abs(skew) <= 86400000)::BIGINT[] AS skews
    FROM (SELECT *, ms - event_time::HUGEINT AS skew FROM requests) GROUP BY ALL
)
SELECT * EXCLUDE (skews), skews[1] AS min_skew_ms, skews[(len(skews) + 1) // 2] AS median_skew_ms,
    skews[-1] AS max_skew_ms
FROM callers
