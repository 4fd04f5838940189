SELECT r.seq, r.sensor_id, r.event_ms, r.celsius, 'danger' AS label
FROM readings r
ASOF JOIN (
    SELECT sensor_id, arrival_ms, arg_max(threshold, seq) AS threshold
    FROM threshold_feed WHERE isfinite(threshold) GROUP BY ALL
) t ON r.sensor_id = t.sensor_id AND r.arrival_ms >= t.arrival_ms
WHERE r.celsius > t.threshold
