WITH hours AS (
    SELECT topic, hour_no, count(ms) AS records,
        median(count(ms)) OVER (PARTITION BY topic, hour_no % 24) AS expected
    FROM (SELECT topic, unnest(range(min(hour_no), max(hour_no) + 1)) AS hour_no
          FROM inputs GROUP BY topic)
    LEFT JOIN inputs USING (topic, hour_no) GROUP BY topic, hour_no
)
SELECT topic, epoch_ms(hour_no * 3600000) AS hour_start, records, expected,
    median(abs(records - expected)) OVER (PARTITION BY topic, hour_no % 24) AS spread,
    (records - expected) / greatest(spread, 1) AS score,
    CASE WHEN score >= 5 THEN 'spike' WHEN score <= -5 THEN 'drop' ELSE 'normal' END AS anomaly
FROM hours
