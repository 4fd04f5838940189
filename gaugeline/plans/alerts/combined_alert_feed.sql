SELECT seq, 'danger' AS kind, sensor_id, event_ms AS alert_ms FROM guarded WHERE celsius > threshold
UNION ALL
SELECT seq, 'jump', sensor_id, event_ms
FROM changes WHERE event_ms - previous_ms <= 1000 AND diff > 1.5
UNION ALL
SELECT seq, 'expired', sensor_id, event_ms + 1000
FROM changes WHERE next_ms IS NULL OR next_ms - event_ms > 1000
