-- Per sensor, the messages whose hour, weekday or flag contradicts their other fields.
SELECT sensor_id, count(*) AS message_count,
       count(*) FILTER (hour_of_day <> hour(event_time)) AS hour_mismatches,
       count(*) FILTER (day_of_week <> dayofweek(event_time)) AS day_mismatches,
       count(*) FILTER (status_flag <> (temperature > 70)::INT) AS flag_mismatches_70,
       count(*) FILTER (status_flag <> (temperature > 80)::INT) AS flag_mismatches_80
FROM {{decoded_messages}}
WHERE sensor_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY sensor_id
