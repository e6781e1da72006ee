-- The first thing that is wrong with each message.
SELECT partition_id, msg_offset,
       CASE WHEN coalesce(octet_length(payload), 0) = 0 THEN 'empty'
            WHEN object IS NULL THEN 'corrupt'
            WHEN sensor_id IS NULL THEN 'no_sensor'
            WHEN event_time IS NULL THEN 'no_time'
            WHEN mistyped THEN 'wrong_type'
            WHEN temperature NOT BETWEEN 0 AND 100 OR humidity NOT BETWEEN 0 AND 100
              OR hour_of_day NOT BETWEEN 0 AND 23 OR day_of_week NOT BETWEEN 0 AND 6
              OR status_flag NOT BETWEEN 0 AND 1 THEN 'out_of_range'
            ELSE 'ok' END AS verdict,
       sensor_id
FROM {{decoded_messages}}
