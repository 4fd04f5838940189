SELECT j.seq, j.sensor_id, j.event_ms, count(*) AS n_context,
    min(r.temperature) AS min_temperature, max(r.temperature) AS max_temperature,
    avg(r.temperature) AS avg_temperature
FROM jumps j JOIN readings r USING (sensor_id)
WHERE r.event_ms BETWEEN j.event_ms - 5000 AND j.event_ms + 5000 GROUP BY ALL
