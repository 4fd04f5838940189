SELECT seq, sensor_id, temperature, diff, threshold
FROM changes
JOIN (VALUES ('sensor_1', 12e-1), ('sensor_2', 9e-1)) rules (sensor_id, threshold) USING (sensor_id)
WHERE diff > threshold
