SELECT sensor_id, event_ms + 1000 AS expired_ms
FROM changes WHERE next_ms IS NULL OR next_ms - event_ms > 1000
