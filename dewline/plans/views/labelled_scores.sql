-- Both classifiers' scores wherever the true class is known.
SELECT * FROM {{document_truths}}
WHERE model_name <> 'humidity' AND score IS NOT NULL AND truth IS NOT NULL
