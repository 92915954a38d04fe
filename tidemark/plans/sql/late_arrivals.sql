WITH v AS (
  SELECT DISTINCT * FROM observations
  WHERE date IS NOT NULL AND value IS NOT NULL AND isfinite(value)
), late AS (
  SELECT a.obs_id, a.panel, a.series_id, a.date, a.batch_id, a.value,
         (SELECT max(b.date) FROM v b WHERE b.panel = a.panel AND b.series_id = a.series_id AND b.batch_id < a.batch_id) AS prior_mark
  FROM v a
)
SELECT obs_id, panel, series_id, date, batch_id, prior_mark,
       (SELECT bool_or(b.value <> l.value) FROM v b
         WHERE b.panel = l.panel AND b.series_id = l.series_id AND b.date = l.date AND b.batch_id < l.batch_id) AS value_changed
FROM late l
WHERE prior_mark IS NOT NULL AND date <= prior_mark
