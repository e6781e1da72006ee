-- Each sensor's newest reading.
SELECT sensor_id, reading_id, event_time, temperature, humidity, latitude, longitude,
       CASE WHEN temperature > 80 THEN 'critical' WHEN temperature > 70 THEN 'warning'
            WHEN temperature IS NULL THEN 'unknown' ELSE 'normal' END AS band
FROM {{placed_readings}}
QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY event_time DESC, reading_id DESC) = 1
