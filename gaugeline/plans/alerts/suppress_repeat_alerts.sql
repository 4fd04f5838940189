WITH RECURSIVE moments AS MATERIALIZED (
    SELECT sensor_id, event_ms, min(seq) AS seq, count(*) AS n FROM jumps GROUP BY ALL
),
notified AS (
    SELECT sensor_id, min(event_ms) AS event_ms FROM moments GROUP BY ALL
    UNION ALL
    SELECT sensor_id, min(m.event_ms) FROM notified JOIN moments m USING (sensor_id)
    WHERE m.event_ms >= notified.event_ms + 30000 GROUP BY ALL
)
SELECT arg_min(m.seq, m.event_ms) AS seq, n.sensor_id, n.event_ms,
    sum(m.n)::BIGINT - 1 AS n_suppressed
FROM moments m ASOF JOIN notified n ON m.sensor_id = n.sensor_id AND m.event_ms >= n.event_ms
GROUP BY ALL
