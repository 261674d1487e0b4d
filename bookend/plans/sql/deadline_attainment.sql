SELECT ['day_producer', 'day', 'producer', 'total'][grouping(utc_day, q.producer) + 1] AS grain,
    coalesce(utc_day::TEXT, 'ALL') AS request_day, coalesce(q.producer, 'ALL') AS producer,
    count(*) AS requests,
    count(*) FILTER (outcome = 'confirmed' AND later.ms - ms <= 10000) AS on_time,
    count(*) FILTER (outcome = 'confirmed' AND later.ms - ms > 10000) AS slow,
    count(*) FILTER (outcome <> 'confirmed') AS unanswered,
    on_time / count(*) AS on_time_share
FROM requests q GROUP BY CUBE (utc_day, q.producer)
