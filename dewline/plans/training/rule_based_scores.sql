-- Predictions by the labelling rules and by each sensor's mean humidity.
SELECT reading_id, sensor_id, event_time, temperature, humidity,
       if(temperature > 70, 1, 0)::DOUBLE AS status_prediction,
       if(temperature > 80 OR abs(temperature - avg(temperature) OVER ())
          > 2 * nullif(stddev_samp(temperature) OVER (), 0), 1, 0)::DOUBLE AS anomaly_prediction,
       avg(humidity) OVER (PARTITION BY sensor_id) AS humidity_prediction
FROM {{placed_readings}}
