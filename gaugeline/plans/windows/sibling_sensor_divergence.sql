WITH means AS (
    SELECT sensor_id, floor(sensor_no / 10)::INTEGER AS gateway, floor(event_ms / 30000) AS slot,
        avg(temperature) AS mean
    FROM readings GROUP BY ALL
)
SELECT a.sensor_id AS sensor_a, b.sensor_id AS sensor_b, gateway, count(*) AS n_windows,
    avg(a.mean - b.mean) AS mean_offset, max(abs(a.mean - b.mean)) AS max_divergence
FROM means a JOIN means b USING (gateway, slot)
WHERE a.sensor_id < b.sensor_id GROUP BY ALL
