-- Hourly means for each served comparison request and listed sensor that has points in range.
WITH requests AS (
    SELECT DISTINCT request_id, trim(listed, ' ') AS sensor_id, field, requested_at AS stop,
           requested_at - to_days(lookback) AS start
    FROM (SELECT *, unnest(string_split(sensor_ids, ',')) AS listed,
                 coalesce(field_name, 'temperature') AS field,
                 coalesce(lookback_days, 7) AS lookback
          FROM dashboard_requests)
    WHERE endpoint = 'historical' AND lookback BETWEEN 1 AND 400 AND sensor_id <> ''
      AND field IN ('temperature', 'humidity', 'anomaly_prediction')),
hourly AS (
    SELECT request_id, r.sensor_id, date_trunc('hour', event_time) AS hour_start,
           avg(value_num) AS mean, count(*) AS points
    FROM requests r JOIN {{current_points}} p
        ON p.sensor_id = r.sensor_id AND field_name = field
       AND event_time >= start AND event_time < stop
    GROUP BY ALL),
windows AS (
    SELECT *, unnest(range(date_trunc('hour', start), stop, INTERVAL 1 HOUR)) AS hour_start
    FROM requests)
SELECT request_id, sensor_id, field AS field_name,
       list(least(hour_start + INTERVAL 1 HOUR, stop) ORDER BY hour_start) AS window_ends,
       list(mean ORDER BY hour_start) AS means
FROM windows LEFT JOIN hourly USING (request_id, sensor_id, hour_start)
GROUP BY request_id, sensor_id, field
HAVING sum(points) > 0
