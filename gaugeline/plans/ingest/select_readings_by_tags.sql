SELECT unnest(if(temperature < 40, ['low,cold', 'cold'], ['hot,high'])) AS selection,
    seq, sensor_id, temperature
FROM readings
