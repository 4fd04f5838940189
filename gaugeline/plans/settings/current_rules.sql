SELECT sensor_id, last(threshold ORDER BY from_ms, seq) AS threshold
FROM updates GROUP BY sensor_id HAVING last(updates.threshold ORDER BY from_ms, seq) != 0
