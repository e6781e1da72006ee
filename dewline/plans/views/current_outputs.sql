-- Each model's latest finite prediction for a row id.
SELECT row_id, model_name, prediction
FROM model_outputs
WHERE isfinite(prediction)
QUALIFY row_number() OVER (
    PARTITION BY row_id, model_name ORDER BY scored_at DESC, prediction DESC) = 1
