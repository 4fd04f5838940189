SELECT seq, sensor_id, event_ms, temperature,
    abs(temperature - lag(temperature, 1, 0) OVER (ORDER BY event_ms, seq)) AS diff
FROM readings QUALIFY diff > 5
