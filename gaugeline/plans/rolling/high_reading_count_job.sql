SELECT seq, sensor_id, coalesce(sensor_no, 0) & 3 AS bucket,
    row_number() OVER (PARTITION BY sensor_id ORDER BY seq) AS key_count,
    row_number() OVER (PARTITION BY bucket ORDER BY seq) AS bucket_count
FROM readings WHERE temperature > 20
