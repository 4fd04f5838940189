SELECT sensor_id, window_end_ms - 30000 AS window_start_ms, window_end_ms, eval_ms, count(*) AS n
FROM (
    SELECT sensor_id, (floor(event_ms / 30000)::BIGINT + 1) * 30000 AS window_end_ms,
        unnest(range(window_end_ms, event_ms, -1000)) AS eval_ms
    FROM readings
)
GROUP BY ALL
