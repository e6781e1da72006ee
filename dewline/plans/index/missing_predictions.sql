-- Each row id and model that lacks its document, its output or a finite value.
WITH expected AS (
    SELECT row_id, sensor_id, true AS indexed,
           unnest(['status', 'anomaly', 'humidity']) AS model_name
    FROM index_docs),
outputs AS (
    SELECT row_id, model_name, count(*) AS outputs, count(*) FILTER (isfinite(prediction)) AS usable
    FROM model_outputs
    WHERE model_name IN ('status', 'anomaly', 'humidity')
    GROUP BY ALL)
SELECT row_id, model_name,
       CASE WHEN indexed IS NULL THEN 'no_document' WHEN outputs IS NULL THEN 'no_output'
            WHEN usable = 0 THEN 'no_value' END AS problem,
       coalesce(outputs, 0) AS output_count, sensor_id
FROM expected FULL JOIN outputs o USING (row_id, model_name)
WHERE problem IS NOT NULL
