SELECT seq, coalesce(sensor_no, 0) & 7 AS bucket,
    row_number() OVER (PARTITION BY bucket ORDER BY seq) AS bucket_count
FROM readings WHERE temperature > 50
