WITH u AS (
  SELECT panel, series_id,
         CASE WHEN any_usable THEN arg_max(units, (usable::INT, fetched_at, meta_id)) END AS units
  FROM (
    SELECT *, bool_or(usable) OVER (PARTITION BY panel, series_id) AS any_usable
    FROM (SELECT panel, series_id, meta_id, fetched_at,
                 status = 200 AND json_valid(body) AS usable,
                 json_extract_string(body, '$.seriess[0].units') AS units
          FROM series_meta)
  )
  GROUP BY panel, series_id, any_usable
)
SELECT panel, series_id, units,
       CASE WHEN lower(trim(units)) LIKE '%billions%' THEN 1000.0
            WHEN lower(trim(units)) LIKE '%millions%' THEN 1.0
            WHEN lower(trim(units)) LIKE '%thousands%' THEN 0.001 ELSE 1.0 END AS multiplier,
       coalesce(lower(trim(units)) LIKE '%billions%' OR lower(trim(units)) LIKE '%millions%'
                OR lower(trim(units)) LIKE '%thousands%', false) AS unit_recognized
FROM u
