SELECT sensor_id, (floor(event_ms / 60000)::BIGINT + 1) * 60000 AS window_end_ms, count(*) AS n,
    min(celsius) AS min_celsius, max(celsius) AS max_celsius, avg(celsius) AS avg_celsius
FROM readings GROUP BY ALL
