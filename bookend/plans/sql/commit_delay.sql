WITH delays AS (
    SELECT consumer_group, topic, utc_day,
        (SELECT epoch_ms(min(committed_at)) FROM commits c
         WHERE c.consumer_group = r.consumer_group AND c.topic = r.topic
             AND c.partition_no = r.partition_no AND c.next_offset > r.record_offset) - ms AS delay
    FROM (SELECT *, unnest((SELECT list(DISTINCT consumer_group) FROM commits)) AS consumer_group
          FROM inputs) r
)
SELECT consumer_group, topic, utc_day AS record_day, count(*) AS records, count(delay) AS covered,
    avg(delay) AS mean_delay_ms, max(delay) AS max_delay_ms
FROM delays GROUP BY ALL
