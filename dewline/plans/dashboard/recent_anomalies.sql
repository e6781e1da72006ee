-- The last day's 100 newest anomalous readings.
SELECT sensor_id, event_time,
       row_number() OVER (ORDER BY event_time DESC, sensor_id)::INT AS rank_no,
       temperature, humidity, anomaly_prediction, location, status_flag
FROM {{point_readings}}
WHERE event_time >= '2024-01-30' AND event_time < '2024-01-31' AND anomaly_prediction >= 0.8
QUALIFY rank_no <= 100
