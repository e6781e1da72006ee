-- The stream ends up with the rows of the batch job.
SELECT * FROM {{reading_features}}
