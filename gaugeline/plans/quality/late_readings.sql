SELECT seq, sensor_id, event_ms, (floor(event_ms / 1000)::BIGINT + 1) * 1000 AS window_end_ms,
    frontier_ms - 5000 AS watermark_ms
FROM arrivals WHERE window_end_ms <= watermark_ms
