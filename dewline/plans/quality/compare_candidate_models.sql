-- Errors of the deployed and the candidate models on the documents that both have scored.
WITH pairs AS (
    SELECT * FROM {{document_truths}} JOIN {{current_outputs}} USING (row_id, model_name)
    WHERE truth IS NOT NULL AND score IS NOT NULL)
SELECT model_name, count(truth) AS pair_count,
       if(model_name = 'humidity', sqrt(avg((score - truth) ** 2)),
          avg(((score > 0.5)::INT <> truth)::INT)) AS deployed_error,
       if(model_name = 'humidity', sqrt(avg((prediction - truth) ** 2)),
          avg(((prediction > 0.5)::INT <> truth)::INT)) AS candidate_error,
       coalesce(candidate_error < deployed_error, false) AS candidate_better
FROM (VALUES ('status'), ('anomaly'), ('humidity')) models (model_name)
LEFT JOIN pairs USING (model_name)
GROUP BY model_name
