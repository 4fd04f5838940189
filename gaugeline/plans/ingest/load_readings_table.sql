SELECT seq, status, if(status = 'ok', sensor_id, NULL) AS sensor_id,
    epoch_ms(if(status = 'ok', event_ms, NULL)) AS ts,
    if(status = 'ok', temperature, NULL) AS temperature
FROM (
    SELECT *, CASE
        WHEN sensor_id IS NULL THEN 'no_sensor'
        WHEN (event_ms BETWEEN -62135596800000 AND 253402300799999) IS NOT TRUE THEN 'bad_time'
        WHEN isfinite(temperature) IS NOT TRUE THEN 'bad_temperature'
        ELSE 'ok'
    END AS status
    FROM sensor_readings
)
