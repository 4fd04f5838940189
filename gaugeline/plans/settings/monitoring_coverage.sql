SELECT sensor_id, count(seq) AS n_readings, since_ms IS NOT NULL AS has_threshold,
    coalesce(last_rule != 0, false) AS has_rule,
    count(seq) FILTER (since_ms IS NULL OR event_ms < since_ms) AS n_unguarded
FROM readings
FULL JOIN (
    SELECT sensor_id, min(event_ms) AS since_ms FROM thresholds GROUP BY ALL
) USING (sensor_id)
FULL JOIN (
    SELECT sensor_id, last(threshold ORDER BY from_ms, seq) AS last_rule FROM updates GROUP BY ALL
) USING (sensor_id)
GROUP BY sensor_id, since_ms, last_rule
