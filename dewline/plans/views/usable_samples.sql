-- Training samples with seven finite features and a status flag of 0 or 1.
SELECT *
FROM training_samples
WHERE isfinite(temperature) AND isfinite(humidity) AND isfinite(temp_change_rate)
  AND isfinite(humidity_change_rate) AND isfinite(avg_temp_last_5min)
  AND hour_of_day IS NOT NULL AND day_of_week IS NOT NULL AND status_flag IN (0, 1)
