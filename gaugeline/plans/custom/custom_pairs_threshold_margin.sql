SELECT r.seq AS reading_seq, t.seq AS threshold_seq, r.sensor_id,
    (floor(r.event_ms / 1000)::BIGINT + 1) * 1000 AS window_end_ms,
    t.threshold - r.celsius AS margin
FROM readings r JOIN thresholds t
    ON r.sensor_id = t.sensor_id AND floor(r.event_ms / 1000) = floor(t.event_ms / 1000)
