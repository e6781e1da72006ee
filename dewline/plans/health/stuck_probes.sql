-- Ten or more equal values in a row. Within a stretch, a reading's place among all of the probe's
-- values and its place among the equal ones rise together.
WITH placed AS (SELECT * FROM {{placed_readings}}),
probes AS (UNPIVOT placed ON temperature, humidity INTO NAME metric VALUE stuck_value),
stretches AS (
    SELECT *, row_number() OVER (PARTITION BY sensor_id, metric ORDER BY event_time, reading_id)
              - row_number() OVER (PARTITION BY sensor_id, metric, stuck_value
                                   ORDER BY event_time, reading_id) AS stretch
    FROM probes)
SELECT sensor_id, metric, min(event_time) AS stuck_from, max(event_time) AS last_seen_at,
       count(*) AS reading_count, stuck_value
FROM stretches
GROUP BY sensor_id, metric, stuck_value, stretch
HAVING count(*) >= 10
