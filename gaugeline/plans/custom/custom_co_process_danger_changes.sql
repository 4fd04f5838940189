SELECT cause, seq, sensor_id, event_ms, in_danger
FROM (
    SELECT *, coalesce(
        last_value(celsius IGNORE NULLS) OVER w > last_value(threshold IGNORE NULLS) OVER w, false
    ) AS in_danger
    FROM (
        SELECT *, 'reading' AS cause FROM readings
        UNION ALL BY NAME
        SELECT *, 'threshold' AS cause FROM thresholds
    )
    WINDOW w AS (PARTITION BY sensor_id ORDER BY event_ms, cause DESC, seq)
)
QUALIFY in_danger != lag(in_danger, 1, false) OVER (
    PARTITION BY sensor_id ORDER BY event_ms, cause DESC, seq
)
