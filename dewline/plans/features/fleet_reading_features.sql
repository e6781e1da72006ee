-- Each reading's features from the history of all sensors together.
SELECT reading_id, sensor_id, event_time,
       coalesce(temperature - lag(temperature) OVER in_order, 0) AS temp_change_rate,
       coalesce(humidity - lag(humidity) OVER in_order, 0) AS humidity_change_rate,
       avg(temperature) OVER (ORDER BY event_time RANGE INTERVAL 5 MINUTE PRECEDING)
           AS avg_temp_last_5min
FROM {{finite_readings}}
WHERE event_time IS NOT NULL
WINDOW in_order AS (ORDER BY event_time, reading_id)
