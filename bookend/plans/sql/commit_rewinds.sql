WITH rewinds AS (
    SELECT consumer_group, topic, partition_no, committed_at,
        lag(next_offset) OVER (PARTITION BY consumer_group, topic, partition_no
                               ORDER BY committed_at, next_offset) AS from_offset,
        next_offset AS to_offset
    FROM commits QUALIFY to_offset < from_offset
)
SELECT *,
    (SELECT count(*) FROM inputs r
     WHERE r.topic = w.topic AND r.partition_no = w.partition_no
         AND r.record_offset >= to_offset AND r.record_offset < from_offset) AS replayed_records
FROM rewinds w
