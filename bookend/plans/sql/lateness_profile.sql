WITH lateness AS (
    SELECT topic,
        max(ms) OVER (PARTITION BY topic, partition_no ORDER BY record_offset) - ms AS late,
        unnest([0, 1000, 10000, 60000, 600000, 3600000, 86400000])::BIGINT AS allowed_ms
    FROM inputs
)
SELECT topic, allowed_ms, count(*) AS records, count(*) FILTER (late > allowed_ms) AS late_records,
    late_records / count(*) AS late_share, max(late) AS max_lateness_ms
FROM lateness GROUP BY topic, allowed_ms
