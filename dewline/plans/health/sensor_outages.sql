-- Pauses of six hours or more between a sensor's readings, or since its last one.
SELECT sensor_id, event_time AS silent_from,
       lead(event_time) OVER (PARTITION BY sensor_id ORDER BY event_time) AS resumed_at,
       (epoch_us(coalesce(resumed_at, TIMESTAMP '2024-01-31')) - epoch_us(event_time)) // 1000000
           AS silent_seconds
FROM (SELECT DISTINCT sensor_id, event_time FROM {{placed_readings}})
WHERE event_time < '2024-01-31'
QUALIFY silent_seconds >= 6 * 3600
