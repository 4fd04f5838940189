SELECT seq, sensor_id, event_ms, temperature, coalesce(diff, abs(temperature)) AS diff
FROM changes WHERE coalesce(changes.diff, abs(temperature)) > 5
