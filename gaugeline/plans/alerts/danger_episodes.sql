SELECT first(seq ORDER BY event_ms, seq) AS start_seq, sensor_id, min(event_ms) AS start_ms,
    max(event_ms) AS end_ms, count(*) AS n, max(celsius) AS peak_celsius
FROM (
    SELECT *, celsius > threshold AS in_danger,
        row_number() OVER (PARTITION BY sensor_id ORDER BY event_ms, seq)
        - row_number() OVER (PARTITION BY sensor_id, in_danger ORDER BY event_ms, seq) AS island
    FROM guarded
)
WHERE in_danger GROUP BY sensor_id, island
