SELECT sensor_id, seq, event_ms, celsius FROM changes WHERE next_ms IS NULL
