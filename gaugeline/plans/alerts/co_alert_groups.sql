WITH RECURSIVE links AS MATERIALIZED (
    SELECT DISTINCT a.sensor_id, b.sensor_id AS other
    FROM jumps a JOIN jumps b ON floor(a.event_ms / 1000) = floor(b.event_ms / 1000)
),
reached AS (
    SELECT sensor_id, sensor_id AS origin FROM links GROUP BY ALL HAVING min(other) = sensor_id
    UNION
    SELECT other, origin FROM reached JOIN links USING (sensor_id) WHERE other > origin
)
SELECT sensor_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY sensor_id
