SELECT sensor_id, min(event_ms) AS start_ms, max(event_ms) AS last_ms, count(*) AS n,
    max(celsius) AS max_celsius
FROM (
    SELECT *, count(*) FILTER (event_ms - previous_ms > 30000) OVER (
        PARTITION BY sensor_id ORDER BY event_ms, seq
    ) AS session_no
    FROM changes
)
GROUP BY sensor_id, session_no
