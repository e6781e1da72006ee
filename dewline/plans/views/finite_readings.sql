-- Each gateway reading once, with non-finite numbers as null.
SELECT DISTINCT reading_id, sensor_id, event_time, received_at,
       if(isfinite(temperature), temperature, NULL) AS temperature,
       if(isfinite(humidity), humidity, NULL) AS humidity,
       if(isfinite(latitude), latitude, NULL) AS latitude,
       if(isfinite(longitude), longitude, NULL) AS longitude
FROM sensor_readings
