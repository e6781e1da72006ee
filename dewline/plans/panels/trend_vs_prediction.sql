-- Hourly means of measured and predicted humidity.
SELECT sensor_id, date_trunc('hour', event_time) AS hour_start, count(*) AS pair_count,
       avg(humidity) AS avg_humidity, avg(humidity_prediction) AS avg_prediction,
       avg(humidity) - avg(humidity_prediction) AS residual
FROM {{placed_documents}}
WHERE humidity IS NOT NULL AND humidity_prediction IS NOT NULL
GROUP BY 1, 2
