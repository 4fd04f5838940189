SELECT window_end_ms, count(*) AS n_sensor_seconds, sum(n)::BIGINT AS n_readings,
    avg(mean) AS avg_celsius, max(mean) AS max_celsius
FROM (
    SELECT (floor(event_ms / 30000)::BIGINT + 1) * 30000 AS window_end_ms,
        sensor_id, floor(event_ms / 1000), count(*) AS n, avg(celsius) AS mean
    FROM readings GROUP BY ALL
)
GROUP BY ALL
