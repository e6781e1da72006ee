-- Row ids under which the index and the waiting writes hold different readings.
WITH readings AS (
    SELECT row_id, sensor_id, event_time, temperature, humidity FROM {{finite_documents}}
    UNION
    SELECT row_id, sensor_id, event_time, if(isfinite(temperature), temperature, NULL),
           if(isfinite(humidity), humidity, NULL)
    FROM index_writes)
SELECT row_id, count(*) AS reading_count, min(event_time) AS first_event_time,
       max(event_time) AS last_event_time, row_id IN (SELECT row_id FROM index_docs) AS in_index
FROM readings
GROUP BY row_id
HAVING count(*) > 1
