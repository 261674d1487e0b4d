WITH to_read AS (
    SELECT *, coalesce(record_offset >= next_offset, true) AS is_unread
    FROM (SELECT *, unnest((SELECT list(DISTINCT consumer_group) FROM commits)) AS consumer_group
          FROM inputs)
    LEFT JOIN positions USING (consumer_group, topic, partition_no)
)
SELECT consumer_group, topic, partition_no, next_offset,
    count(*) FILTER (is_unread) AS lag_records,
    sum(if(is_unread, bytes, 0))::BIGINT AS lag_bytes,
    min(record_ts) FILTER (is_unread) AS oldest_unread_ts
FROM to_read GROUP BY ALL
