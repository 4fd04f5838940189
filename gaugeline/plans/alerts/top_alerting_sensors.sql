SELECT hour_end_ms,
    row_number() OVER (PARTITION BY hour_end_ms ORDER BY n_jumps DESC, sensor_id)::INT AS rank_no,
    sensor_id, n_jumps
FROM (
    SELECT (floor(event_ms / 3600000)::BIGINT + 1) * 3600000 AS hour_end_ms, sensor_id,
        count(*) AS n_jumps
    FROM jumps GROUP BY ALL
)
QUALIFY rank_no <= 10
