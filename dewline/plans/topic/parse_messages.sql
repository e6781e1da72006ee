-- The messages that name a sensor and a time, with missing numbers set to 0 and counted.
SELECT concat_ws('_', sensor_id, partition_id, msg_offset) AS row_id, sensor_id, event_time,
       coalesce(m.temperature, 0) AS temperature, coalesce(m.humidity, 0) AS humidity,
       coalesce(hour_no, 0) AS hour_of_day, coalesce(day_no, 0) AS day_of_week,
       coalesce(m.temp_change_rate, 0) AS temp_change_rate,
       coalesce(m.humidity_change_rate, 0) AS humidity_change_rate,
       coalesce(m.avg_temp_last_5min, 0) AS avg_temp_last_5min,
       coalesce(flag, 0) AS status_flag, location,
       (8 - list_count([m.temperature, m.humidity, hour_no, day_no, m.temp_change_rate,
                        m.humidity_change_rate, m.avg_temp_last_5min, flag]))::INT AS filled_count
FROM (SELECT *, try_cast(hour_of_day AS INT) AS hour_no, try_cast(day_of_week AS INT) AS day_no,
             try_cast(status_flag AS INT) AS flag
      FROM {{decoded_messages}}) m
WHERE sensor_id IS NOT NULL AND event_time IS NOT NULL
