SELECT sensor_id, (floor(event_ms / 3600000)::BIGINT + 1) * 3600000 AS window_end_ms,
    count(celsius) AS n_readings, count(threshold) AS n_thresholds,
    max(celsius) AS max_celsius, min(threshold) AS min_threshold
FROM (FROM readings UNION ALL BY NAME FROM thresholds) GROUP BY ALL
