-- How many objects hold each field with each JSON type, or lack a declared field.
WITH objects AS (SELECT * FROM {{message_objects}} WHERE object IS NOT NULL),
expected AS (
    SELECT partition_id, msg_offset, true AS expected,
           unnest(['sensor_id', 'temperature', 'humidity', 'timestamp', 'hour_of_day',
                   'day_of_week', 'temp_change_rate', 'humidity_change_rate',
                   'avg_temp_last_5min', 'status_flag', 'location']) AS field_name
    FROM objects)
SELECT field_name, coalesce(json_type, 'absent') AS json_type, expected IS NOT NULL AS declared,
       count(*) AS message_count, min(broker_time) AS first_seen, max(broker_time) AS last_seen
FROM expected
FULL JOIN {{message_members}} USING (partition_id, msg_offset, field_name)
JOIN objects USING (partition_id, msg_offset)
GROUP BY 1, 2, 3
