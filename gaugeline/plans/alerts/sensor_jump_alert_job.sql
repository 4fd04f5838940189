SELECT seq, sensor_id, temperature, abs(temperature - lag(temperature, 1, 0) OVER w) AS diff
FROM readings WINDOW w AS (PARTITION BY sensor_id ORDER BY seq) QUALIFY diff > 5
