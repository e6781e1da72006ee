-- Documents that have a sensor and a time.
SELECT * FROM {{finite_documents}} WHERE sensor_id IS NOT NULL AND event_time IS NOT NULL
