SELECT sensor_id, (floor(event_ms / 30000)::BIGINT + 1) * 30000 AS window_end_ms, count(*) AS n,
    median(temperature) AS median_temperature, mad(temperature) AS median_deviation
FROM readings GROUP BY ALL
