-- Each sample's z-score and anomaly label.
SELECT *, (temperature - mean_temperature) / nullif(std_temperature, 0) AS zscore,
       if(temperature > 80 OR abs(zscore) > 2, 1, 0) AS is_temp_anomaly
FROM (SELECT *, avg(temperature) OVER () AS mean_temperature,
             stddev_samp(temperature) OVER () AS std_temperature
      FROM (SELECT sample_id, if(isfinite(temperature), temperature, NULL) AS temperature
            FROM training_samples))
