-- Runs of consecutive documents that fire a rule. A run is told by the misses before it.
WITH checks AS (
    SELECT rule_id, d.sensor_id, event_time, row_id, comparison,
           CASE metric WHEN 'temperature' THEN temperature WHEN 'humidity' THEN humidity
                       WHEN 'anomaly_prediction' THEN anomaly_prediction END AS number,
           CASE comparison WHEN '>' THEN number > threshold WHEN '>=' THEN number >= threshold
                           WHEN '<' THEN number < threshold WHEN '<=' THEN number <= threshold END
               AS fires
    FROM {{placed_documents}} d
    JOIN alert_rules r ON r.sensor_id IS NULL OR r.sensor_id = d.sensor_id
    WHERE enabled AND isfinite(threshold)),
runs AS (
    SELECT *, count(*) FILTER (fires IS NOT TRUE)
        OVER (PARTITION BY rule_id, sensor_id ORDER BY event_time, row_id) AS misses
    FROM checks)
SELECT rule_id, sensor_id,
       row_number() OVER (PARTITION BY rule_id, sensor_id ORDER BY misses) AS episode_no,
       min(event_time) AS opened_at, max(event_time) AS last_seen_at, count(*) AS reading_count,
       if(comparison IN ('<', '<='), min(number), max(number)) AS peak
FROM runs
WHERE fires
GROUP BY rule_id, sensor_id, comparison, misses
