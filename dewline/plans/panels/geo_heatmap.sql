-- Figures for each cell of ten by ten degrees.
SELECT (floor(latitude / 10) * 10)::INT AS cell_latitude,
       (floor(longitude / 10) * 10)::INT AS cell_longitude,
       count(*) AS reading_count, count(DISTINCT d.sensor_id) AS sensor_count,
       avg(temperature) AS avg_temperature, avg(humidity) AS avg_humidity,
       count(*) FILTER (anomaly_prediction >= 0.8) AS anomaly_count
FROM {{finite_documents}} d JOIN {{parse_locations}} USING (row_id)
WHERE verdict = 'ok'
GROUP BY 1, 2
