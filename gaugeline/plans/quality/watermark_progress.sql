SELECT (floor(arrival_ms / 60000)::BIGINT + 1) * 60000 AS minute_end_ms, count(*) AS n_readings,
    max(max(event_ms)) OVER (ORDER BY minute_end_ms) - 5000 AS watermark_ms,
    minute_end_ms - watermark_ms AS lag_ms
FROM readings GROUP BY minute_end_ms
