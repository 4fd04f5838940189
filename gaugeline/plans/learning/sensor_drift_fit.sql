WITH timed AS (
    SELECT *, (event_ms - min(event_ms) OVER (PARTITION BY sensor_id)) / 86400000 AS elapsed
    FROM readings WHERE abs(event_ms - arrival_ms) <= 86400000
),
fits AS (
    SELECT sensor_id, count(*) AS n, regr_slope(temperature, elapsed) AS slope_per_day,
        regr_intercept(temperature, elapsed) AS start_temperature
    FROM timed GROUP BY ALL HAVING max(event_ms) - min(event_ms) >= 3600000
)
SELECT fits.*, sqrt(avg((temperature - start_temperature - slope_per_day * elapsed) ** 2)) AS rmse
FROM fits JOIN timed USING (sensor_id) GROUP BY ALL
