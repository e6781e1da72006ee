-- Each sensor's last document before the snapshot time.
SELECT sensor_id, row_id, event_time, temperature, humidity, anomaly_prediction,
       CASE WHEN temperature > 80 THEN 'critical' WHEN temperature > 70 THEN 'warning'
            WHEN temperature IS NULL THEN 'unknown' ELSE 'normal' END AS band,
       (epoch_us(TIMESTAMP '2024-01-31') - epoch_us(event_time)) // 1000000 AS age_seconds
FROM {{placed_documents}}
WHERE event_time < '2024-01-31'
QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY event_time DESC, row_id DESC) = 1
