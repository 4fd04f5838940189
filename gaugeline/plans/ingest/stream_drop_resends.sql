SELECT DISTINCT sensor_id, event_ms, temperature FROM readings
