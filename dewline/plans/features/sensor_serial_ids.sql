-- Each sensor's readings numbered from 1, those without a time last.
SELECT reading_id, sensor_id,
       row_number() OVER (PARTITION BY sensor_id ORDER BY event_time NULLS LAST, reading_id)
           AS serial_no,
       sensor_id || '_' || serial_no AS row_id
FROM {{finite_readings}}
WHERE sensor_id IS NOT NULL
