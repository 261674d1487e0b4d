SELECT epoch_ms(start_ms) AS window_start, epoch_ms(start_ms + 3600000) AS window_end,
    count(*) AS confirmations, count(*) FILTER (status = 'FAIL') AS failures,
    failures / confirmations AS failure_share
FROM (SELECT status, (ms // 900000 - unnest(range(4))) * 900000 AS start_ms FROM matches)
GROUP BY start_ms HAVING failures >= 2 AND failures * 10 >= confirmations * 3
