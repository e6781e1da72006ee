-- The stream ends up with the rows of the batch join.
SELECT * FROM {{join_predictions}}
