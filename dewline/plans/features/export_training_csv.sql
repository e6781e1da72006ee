-- The eight training columns of every reading that has both measured values.
SELECT * EXCLUDE (reading_id, sensor_id, event_time)
FROM {{reading_features}}
WHERE temperature IS NOT NULL AND humidity IS NOT NULL
