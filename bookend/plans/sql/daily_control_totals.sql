WITH days AS (
    SELECT unnest(generate_series(min(utc_day), max(utc_day), INTERVAL 1 DAY))::DATE AS record_day
    FROM inputs
)
SELECT record_day,
    (SELECT count(*) FROM requests
     WHERE utc_day < record_day AND coalesce(later.utc_day >= record_day, true)) AS opening_pending,
    (SELECT count(*) FROM requests WHERE utc_day = record_day) AS requests,
    (SELECT count(*) FROM responses WHERE utc_day = record_day) AS responses,
    (SELECT count(*) FROM matches WHERE utc_day = record_day) AS confirmed,
    (SELECT count(*) FROM requests WHERE utc_day = record_day AND earlier.is_request) AS superseded,
    (SELECT count(*) FROM responses WHERE utc_day = record_day AND outcome = 'orphan') AS orphans,
    (SELECT count(reason) FROM inputs WHERE utc_day = record_day) AS dead_letters,
    (SELECT count(*) FROM requests
     WHERE utc_day <= record_day AND coalesce(later.utc_day > record_day, true)) AS closing_pending
FROM days
