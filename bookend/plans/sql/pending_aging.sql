WITH waiting AS (
    SELECT producer, payload, now_ms - ms AS age_ms FROM requests WHERE outcome = 'pending'
    UNION ALL
    SELECT 'unknown', payload, (SELECT max(ms) FROM replayed) - stored_at
    FROM pending_snapshot ANTI JOIN replayed USING (booking_id)
)
SELECT producer,
    CASE WHEN age_ms < 3600000 THEN 'under_1h'
         WHEN age_ms < 86400000 THEN 'under_1d'
         WHEN age_ms < 604800000 THEN 'under_7d'
         ELSE 'older' END AS age_band,
    count(*) AS pending, sum(coalesce(strlen(payload), 0))::BIGINT AS payload_bytes,
    max(age_ms) AS max_age_ms
FROM waiting GROUP BY ALL
