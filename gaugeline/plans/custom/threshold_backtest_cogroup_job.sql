WITH r AS (SELECT *, event_ms - (event_ms % 3600000 + 3600000) % 3600000 AS start_ms FROM readings),
t AS (SELECT *, event_ms - (event_ms % 3600000 + 3600000) % 3600000 AS start_ms FROM thresholds)
SELECT sensor_id, start_ms + 3600000 AS window_end_ms, t.seq AS threshold_seq, threshold,
    count(celsius) AS n_readings,
    CASE WHEN threshold IS NOT NULL THEN count(*) FILTER (celsius > threshold) END AS n_above
FROM r FULL JOIN t USING (sensor_id, start_ms)
GROUP BY 1, 2, 3, 4
