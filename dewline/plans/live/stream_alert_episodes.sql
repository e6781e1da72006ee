-- Runs of readings above 80 degrees. A run is told by the number of other readings before it.
WITH readings AS (
    SELECT *, row_number() OVER in_order AS place, lead(event_time) OVER in_order AS next_time,
           count(*) FILTER ((temperature > 80) IS NOT TRUE) OVER in_order AS others
    FROM {{placed_readings}}
    WINDOW in_order AS (PARTITION BY sensor_id ORDER BY event_time, reading_id))
SELECT first(reading_id ORDER BY place) AS first_reading_id, sensor_id,
       min(event_time) AS opened_at, max(event_time) AS last_seen_at,
       last(next_time ORDER BY place) AS closed_at, count(*) AS reading_count,
       max(temperature) AS peak
FROM readings
WHERE temperature > 80
GROUP BY sensor_id, others
