-- Documents at least two standard deviations from the mean temperature.
SELECT *, CASE WHEN abs(zscore) >= 4 THEN 'critical' WHEN abs(zscore) >= 3 THEN 'high'
               ELSE 'warning' END AS severity
FROM (SELECT row_id, sensor_id, event_time, temperature,
             (temperature - avg(temperature) OVER ()) / nullif(stddev_samp(temperature) OVER (), 0)
                 AS zscore
      FROM {{finite_documents}})
WHERE abs(zscore) >= 2
