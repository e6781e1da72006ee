-- Runs of five or more climbing readings. A run is told by the number of breaks up to it.
WITH steps AS (
    SELECT *, temperature > lag(temperature) OVER in_order
              AND event_time <= lag(event_time) OVER in_order + INTERVAL 5 MINUTE AS climbs
    FROM {{placed_readings}}
    WINDOW in_order AS (PARTITION BY sensor_id ORDER BY event_time, reading_id))
SELECT arg_min(reading_id, temperature) AS first_reading_id, sensor_id,
       min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS reading_count,
       min(temperature) AS start_temperature, max(temperature) AS end_temperature
FROM (SELECT *, count(*) FILTER (climbs IS NOT TRUE)
                OVER (PARTITION BY sensor_id ORDER BY event_time, reading_id) AS breaks
      FROM steps)
GROUP BY sensor_id, breaks
HAVING count(*) >= 5
