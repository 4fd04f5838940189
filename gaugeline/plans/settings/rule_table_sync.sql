SELECT sensor_id, threshold, seq AS update_seq
FROM updates QUALIFY seq = max(seq) OVER (PARTITION BY sensor_id) AND threshold != 0
