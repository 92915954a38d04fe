SELECT panel, series_id, max(date) AS last_date, count(DISTINCT obs_id) AS n_valid
FROM observations
WHERE date IS NOT NULL AND value IS NOT NULL AND isfinite(value)
GROUP BY ALL
