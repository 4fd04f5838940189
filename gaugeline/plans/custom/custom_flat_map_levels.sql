SELECT seq, level, sensor_id, temperature - level AS excess
FROM (SELECT *, unnest([20, 40, 50]) AS level FROM readings) WHERE temperature > level
