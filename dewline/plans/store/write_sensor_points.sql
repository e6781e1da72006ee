-- The value of the highest reading id for each point that the readings give.
SELECT 'sensor_prediction' AS measurement, sensor_id, event_time, field_name,
       arg_max(number, reading_id) AS value_num
FROM (UNPIVOT {{placed_readings}} ON temperature, humidity INTO NAME field_name VALUE number)
GROUP BY ALL
