SELECT seq AS start_seq, sensor_id, event_ms AS start_ms, event_ms + 10000 AS alarm_ms
FROM changes WHERE (temperature > 50) != coalesce(previous > 50, false)
WINDOW w AS (PARTITION BY sensor_id ORDER BY event_ms, seq)
QUALIFY temperature > 50 AND coalesce(lead(event_ms) OVER w > alarm_ms, true)
