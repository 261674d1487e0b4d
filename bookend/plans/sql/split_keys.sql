WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY booking_id, partition_no) AS here
    FROM responses WHERE booking_id IS NOT NULL
),
homed AS (
    SELECT *,
        first(partition_no) OVER (PARTITION BY booking_id ORDER BY here DESC, partition_no) AS home
    FROM sized
)
SELECT booking_id, count(DISTINCT partition_no)::INT AS partition_count, count(*) AS responses,
    home AS home_partition, count(*) FILTER (partition_no <> home) AS stray_responses,
    min(record_ts) FILTER (partition_no <> home) AS first_stray_ts
FROM homed GROUP BY ALL HAVING partition_count > 1
