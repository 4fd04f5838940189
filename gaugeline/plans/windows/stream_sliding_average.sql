SELECT sensor_id, (floor(event_ms / 5000)::BIGINT + 1) * 5000 + later AS window_end_ms,
    count(*) AS n, avg(celsius) AS avg_celsius
FROM (SELECT *, unnest(range(0, 30000, 5000)) AS later FROM readings) GROUP BY ALL
