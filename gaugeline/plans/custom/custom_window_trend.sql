WITH seconds AS (
    SELECT sensor_id, event_ms - (event_ms % 1000 + 1000) % 1000 AS second_ms,
        event_ms - (event_ms % 30000 + 30000) % 30000 + 30000 AS window_end_ms,
        avg(celsius) AS celsius
    FROM readings GROUP BY ALL)
SELECT a.sensor_id, a.window_end_ms, count(DISTINCT a.second_ms) AS n_seconds,
    median((b.celsius - a.celsius) * 1000 / (b.second_ms - a.second_ms)) AS celsius_per_second
FROM seconds a
LEFT JOIN seconds b
    ON a.sensor_id = b.sensor_id AND a.window_end_ms = b.window_end_ms AND a.second_ms < b.second_ms
GROUP BY ALL
