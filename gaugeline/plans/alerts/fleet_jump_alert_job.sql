SELECT seq, sensor_id, temperature,
    abs(temperature - lag(temperature, 1, 0) OVER (ORDER BY seq)) AS diff
FROM readings QUALIFY diff > 5
