SELECT seq, sensor_id, event_ms, celsius, threshold, 'danger' AS label
FROM guarded WHERE celsius > threshold
