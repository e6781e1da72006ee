-- Each reading's features from its own sensor's history.
SELECT reading_id, sensor_id, event_time, temperature, humidity,
       hour(event_time)::INT AS hour_of_day, dayofweek(event_time)::INT AS day_of_week,
       coalesce(temperature - lag(temperature) OVER in_order, 0) AS temp_change_rate,
       coalesce(humidity - lag(humidity) OVER in_order, 0) AS humidity_change_rate,
       avg(temperature) OVER (
           PARTITION BY sensor_id ORDER BY event_time RANGE INTERVAL 5 MINUTE PRECEDING)
           AS avg_temp_last_5min,
       if(temperature > 70, 1, 0) AS status_flag
FROM {{placed_readings}}
WINDOW in_order AS (PARTITION BY sensor_id ORDER BY event_time, reading_id)
