SELECT panel, series_id, date, value, batch_id, position FROM observations
WHERE date IS NOT NULL AND value IS NOT NULL AND isfinite(value)
QUALIFY row_number() OVER (PARTITION BY panel, series_id, date ORDER BY batch_id DESC, position DESC) = 1
