SELECT u.seq AS update_seq, u.sensor_id, u.threshold, count(g.update_seq) AS n_readings,
    count(*) FILTER (g.diff > u.threshold) AS n_alerts
FROM updates u
LEFT JOIN (
    SELECT v.update_seq, r.diff
    FROM changes r
    ASOF JOIN rule_versions v ON r.sensor_id = v.sensor_id AND r.event_ms >= v.from_ms
) g ON g.update_seq = u.seq
WHERE u.threshold != 0 GROUP BY ALL
