SELECT sensor_id, event_ms AS valid_from_ms,
    lead(event_ms) OVER (PARTITION BY sensor_id ORDER BY event_ms) AS valid_to_ms, threshold
FROM (
    FROM threshold_versions
    QUALIFY threshold IS DISTINCT FROM lag(threshold) OVER (
        PARTITION BY sensor_id ORDER BY event_ms
    )
)
