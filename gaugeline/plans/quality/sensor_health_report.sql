SELECT sensor_id, count(*) AS n_rows, count(*) - count(event_ms) AS n_unusable,
    count(event_ms) - count(DISTINCT event_ms) AS n_resent,
    count(*) FILTER (event_ms < newest_ms) AS n_out_of_order,
    max(nullif(event_ms - previous_ms, 0)) AS max_gap_ms, max(event_ms) AS last_event_ms
FROM (SELECT seq, sensor_id FROM sensor_readings WHERE sensor_id IS NOT NULL)
LEFT JOIN (
    SELECT seq, event_ms, previous_ms,
        max(event_ms) OVER (PARTITION BY sensor_id ORDER BY seq) AS newest_ms
    FROM changes
) USING (seq)
GROUP BY sensor_id
