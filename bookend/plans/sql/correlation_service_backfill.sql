SELECT topic, partition_no, record_offset, booking_id, outcome,
    partner.partition_no AS partner_partition, partner.record_offset AS partner_offset
FROM (SELECT *, CASE WHEN is_request THEN later WHEN outcome = 'matched' THEN earlier END AS partner
      FROM replayed)
UNION ALL
SELECT topic, partition_no, record_offset, NULL, 'dead_letter', NULL, NULL
FROM inputs WHERE reason IS NOT NULL
