-- Readings more than 100 back weigh less than a double can tell.
SELECT seq, sensor_id, list_reduce(recent, lambda a, b: (a + b) / 2) AS smooth_celsius, threshold,
    celsius > threshold AS raw_above
FROM (
    SELECT *, list(celsius) OVER (
        PARTITION BY sensor_id ORDER BY event_ms, seq ROWS 100 PRECEDING
    ) AS recent
    FROM guarded
)
WHERE smooth_celsius > threshold
