WITH u AS (
  SELECT panel, series_id, fetched_at, json_extract_string(body, '$.seriess[0].units') AS units
  FROM series_meta
  WHERE status = 200 AND json_valid(body)
), f AS (
  SELECT *, CASE WHEN lower(trim(units)) LIKE '%billions%' THEN 1000.0
                 WHEN lower(trim(units)) LIKE '%millions%' THEN 1.0
                 WHEN lower(trim(units)) LIKE '%thousands%' THEN 0.001 ELSE 1.0 END AS multiplier
  FROM u WHERE units IS NOT NULL
)
SELECT panel, series_id, count(DISTINCT units) AS n_spellings, count(DISTINCT multiplier) AS n_factors,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM f GROUP BY ALL HAVING count(DISTINCT units) > 1
