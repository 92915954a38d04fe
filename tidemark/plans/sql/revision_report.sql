WITH v AS (
  SELECT * FROM observations WHERE date IS NOT NULL AND value IS NOT NULL AND isfinite(value)
), s AS (
  SELECT panel, series_id, date,
         count(DISTINCT batch_id) AS n_batches,
         count(DISTINCT value) AS n_values,
         arg_min(value, batch_id * 1000000 + position) AS first_value,
         arg_max(value, batch_id * 1000000 + position) AS last_value
  FROM v GROUP BY ALL
)
SELECT *, last_value - first_value AS revision FROM s WHERE n_batches >= 2
