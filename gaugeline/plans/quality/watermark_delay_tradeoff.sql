SELECT size_ms, delay_ms, (SELECT count(*) FROM readings) AS n_readings, (
    SELECT count(*) FROM arrivals
    WHERE (floor(event_ms / size_ms)::BIGINT + 1) * size_ms + delay_ms <= frontier_ms
) AS n_late
FROM (
    SELECT size_ms, unnest([1000, 5000, 10000, 60000])::BIGINT AS delay_ms
    FROM (SELECT unnest([1000, 30000, 3600000])::BIGINT AS size_ms)
)
