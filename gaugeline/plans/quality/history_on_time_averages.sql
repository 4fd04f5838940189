SELECT sensor_id, (floor(event_ms / 1000)::BIGINT + 1) * 1000 AS window_end_ms, count(*) AS n,
    avg(celsius) AS avg_celsius
FROM arrivals WHERE frontier_ms IS NULL OR window_end_ms + 5000 > frontier_ms GROUP BY ALL
