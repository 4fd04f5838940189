SELECT r.seq, r.sensor_id, r.temperature, r.diff
FROM (
    SELECT *, abs(temperature - lag(temperature) OVER w) AS diff
    FROM readings WINDOW w AS (PARTITION BY sensor_id ORDER BY arrival_ms, seq)
) r
ASOF JOIN rule_versions v ON r.sensor_id = v.sensor_id AND r.arrival_ms >= v.from_ms
WHERE v.threshold != 0 AND r.diff > v.threshold
