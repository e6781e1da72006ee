-- Each message with its declared fields, null where absent or of another type.
WITH members AS (
    SELECT *, CASE WHEN field_name IN ('sensor_id', 'location') THEN json_type = 'string'
                   WHEN field_name IN ('timestamp', 'hour_of_day', 'day_of_week', 'status_flag')
                       THEN json_type = 'integer'
                   WHEN field_name IN ('temperature', 'humidity', 'temp_change_rate',
                                       'humidity_change_rate', 'avg_temp_last_5min')
                       THEN json_type IN ('integer', 'decimal') END AS fits,
           if(fits, try_cast(text AS DOUBLE), NULL) AS number
    FROM {{message_members}}),
fields AS (
    SELECT partition_id, msg_offset,
           max(text) FILTER (fits AND field_name = 'sensor_id') AS sensor_id,
           max(text) FILTER (fits AND field_name = 'location') AS location,
           max(number) FILTER (field_name = 'timestamp'
               AND number BETWEEN -62135596800000 AND 253402300799999)::BIGINT AS epoch_ms,
           max(number) FILTER (field_name = 'temperature') AS temperature,
           max(number) FILTER (field_name = 'humidity') AS humidity,
           max(number) FILTER (field_name = 'hour_of_day') AS hour_of_day,
           max(number) FILTER (field_name = 'day_of_week') AS day_of_week,
           max(number) FILTER (field_name = 'temp_change_rate') AS temp_change_rate,
           max(number) FILTER (field_name = 'humidity_change_rate') AS humidity_change_rate,
           max(number) FILTER (field_name = 'avg_temp_last_5min') AS avg_temp_last_5min,
           max(number) FILTER (field_name = 'status_flag') AS status_flag,
           bool_or(NOT fits AND json_type <> 'null') AS mistyped
    FROM members
    GROUP BY ALL)
SELECT *, epoch_ms(epoch_ms) AS event_time
FROM {{message_objects}} LEFT JOIN fields USING (partition_id, msg_offset)
