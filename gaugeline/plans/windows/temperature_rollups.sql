SELECT size_ms, sensor_id, (floor(event_ms / size_ms)::BIGINT + 1) * size_ms AS window_end_ms,
    count(*) AS n, min(celsius) AS min_celsius, max(celsius) AS max_celsius,
    avg(celsius) AS avg_celsius
FROM (SELECT *, unnest([30000, 3600000, 86400000])::BIGINT AS size_ms FROM readings) GROUP BY ALL
