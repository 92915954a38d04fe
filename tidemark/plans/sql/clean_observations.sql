SELECT obs_id, panel, source, series_id, date, value, batch_id, position, is_snapshot, loaded_at
FROM observations
WHERE date IS NOT NULL AND value IS NOT NULL AND isfinite(value)
