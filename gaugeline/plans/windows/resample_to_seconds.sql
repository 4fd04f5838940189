SELECT sensor_id, tick_ms, celsius, tick_ms - event_ms AS age_ms
FROM (
    SELECT *, unnest(range(ceil(event_ms / 1000)::BIGINT * 1000, event_ms + 10000, 1000)) AS tick_ms
    FROM readings
)
QUALIFY row_number() OVER (PARTITION BY sensor_id, tick_ms ORDER BY event_ms DESC, seq DESC) = 1
