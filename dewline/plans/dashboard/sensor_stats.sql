-- Each sensor's last day: readings, means of hourly means, and where it last was.
WITH readings AS (
    SELECT * FROM {{point_readings}}
    WHERE event_time >= '2024-01-30' AND event_time < '2024-01-31'),
hours AS (
    SELECT sensor_id, count(*) AS readings, avg(temperature) AS temperature,
           avg(humidity) AS humidity, avg(anomaly_prediction) AS anomaly, max(event_time) AS latest
    FROM readings
    GROUP BY sensor_id, date_trunc('hour', event_time)),
sensors AS (
    SELECT sensor_id, sum(readings)::BIGINT AS reading_count, avg(temperature) AS avg_temperature,
           avg(humidity) AS avg_humidity, avg(anomaly) AS avg_anomaly_score,
           max(latest) AS last_reading
    FROM hours
    GROUP BY sensor_id)
SELECT s.*, r.location
FROM sensors s JOIN readings r ON r.sensor_id = s.sensor_id AND r.event_time = s.last_reading
