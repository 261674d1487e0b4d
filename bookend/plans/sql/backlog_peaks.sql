WITH changes AS (
    SELECT ms, 1 AS change FROM requests
    UNION ALL SELECT later.ms, -1 FROM requests WHERE outcome <> 'pending'
    UNION ALL SELECT unnest(range(min(hour_no), max(hour_no) + 1)) * 3600000, 0 FROM replayed
),
levels AS (
    SELECT ms, ms // 3600000 * 3600000 AS hour_ms, sum(sum(change)) OVER (ORDER BY ms) AS backlog,
        coalesce(lead(ms) OVER (ORDER BY ms), hour_ms + 3600000) - ms AS lasting
    FROM changes GROUP BY ms
)
SELECT epoch_ms(hour_ms) AS hour_start, max(backlog)::BIGINT AS peak_pending,
    epoch_ms(first(ms ORDER BY backlog DESC, ms)) AS peak_at,
    arg_max(backlog, ms)::BIGINT AS closing_pending,
    sum(backlog * lasting) / 3600000 AS mean_pending
FROM levels GROUP BY ALL
