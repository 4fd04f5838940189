WITH ranked AS (
    SELECT sensor_id, diff, count(*) OVER (PARTITION BY sensor_id) AS n_train,
        count(*) OVER (PARTITION BY sensor_id ORDER BY diff) AS at_or_below
    FROM changes WHERE diff IS NOT NULL AND event_ms < 1709683200000
),
limits AS (
    SELECT sensor_id, n_train, min(diff) AS threshold
    FROM ranked WHERE n_train >= 30 AND 100 * at_or_below >= 99 * n_train GROUP BY ALL
)
SELECT limits.*, count(diff) AS n_test, count(*) FILTER (diff > threshold) AS n_test_alerts
FROM limits LEFT JOIN (FROM changes WHERE event_ms >= 1709683200000) USING (sensor_id)
WHERE threshold > 0 GROUP BY ALL
