SELECT seq, sensor_id, event_ms, temperature, diff
FROM changes WHERE event_ms - previous_ms <= 1000 AND diff > 1.5
