-- Each sensor's latest reading of the last week, if its location is two plain decimals.
WITH latest AS (
    SELECT *, regexp_extract(
        location, '^[\s\v]*([+-]?\d+(?:\.\d+)?)[\s\v]*,[\s\v]*([+-]?\d+(?:\.\d+)?)[\s\v]*$',
        ['latitude', 'longitude']) AS place
    FROM {{point_readings}}
    WHERE event_time >= '2024-01-24' AND event_time < '2024-01-31'
    QUALIFY event_time = max(event_time) OVER (PARTITION BY sensor_id))
SELECT sensor_id, place.latitude::DOUBLE AS latitude, place.longitude::DOUBLE AS longitude,
       event_time AS last_reading, status_flag, temperature AS current_temperature,
       humidity AS current_humidity
FROM latest
WHERE place.latitude <> ''
