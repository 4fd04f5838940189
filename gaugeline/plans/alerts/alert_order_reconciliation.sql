SELECT *, if(arrival_diff > 5, 'spurious', 'missed') AS verdict
FROM (
    SELECT seq, sensor_id, abs(temperature - lag(temperature) OVER w) AS arrival_diff,
        diff AS event_diff
    FROM changes WINDOW w AS (PARTITION BY sensor_id ORDER BY seq)
)
WHERE coalesce(arrival_diff > 5, false) != coalesce(event_diff > 5, false)
