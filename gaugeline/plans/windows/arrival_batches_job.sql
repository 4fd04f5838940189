SELECT sensor_id, (floor(arrival_ms / 5000)::BIGINT + 1) * 5000 AS window_end_ms, sensor_no,
    list(event_ms ORDER BY seq) AS event_times, list(celsius ORDER BY seq) AS celsius
FROM readings GROUP BY ALL
