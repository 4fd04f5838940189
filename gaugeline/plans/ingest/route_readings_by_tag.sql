SELECT seq, sensor_id, event_ms, temperature,
    if(temperature < 40, ['cold', 'low'], ['hot', 'high']) AS tags
FROM readings
