SELECT day_end_ms, sensor_id, arg_max(threshold, event_ms) AS threshold, max(event_ms) AS since_ms
FROM threshold_versions
JOIN (
    SELECT DISTINCT (floor(event_ms / 86400000)::BIGINT + 1) * 86400000 AS day_end_ms
    FROM thresholds
) ON event_ms < day_end_ms
GROUP BY ALL
