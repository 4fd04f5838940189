SELECT r.seq, r.sensor_id, r.event_ms, r.temperature, r.diff, v.threshold
FROM changes r ASOF JOIN rule_versions v ON r.sensor_id = v.sensor_id AND r.event_ms >= v.from_ms
WHERE v.threshold != 0 AND r.diff > v.threshold
