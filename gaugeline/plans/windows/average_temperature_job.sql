SELECT sensor_id, (floor(event_ms / 1000)::BIGINT + 1) * 1000 AS window_end_ms,
    avg(celsius) AS avg_celsius
FROM readings GROUP BY ALL
