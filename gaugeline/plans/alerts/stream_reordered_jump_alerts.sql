SELECT seq, sensor_id, event_ms, temperature,
    abs(temperature - lag(temperature, 1, 0) OVER w) AS diff
FROM readings WHERE arrival_ms - event_ms <= 5000
WINDOW w AS (PARTITION BY sensor_id ORDER BY event_ms, seq) QUALIFY diff > 5
