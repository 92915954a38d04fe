WITH marks AS (
  SELECT panel, series_id, max(batch_id) AS snap FROM observations WHERE is_snapshot GROUP BY ALL
), cur AS (
  SELECT o.panel, o.series_id, o.date, o.value FROM observations o LEFT JOIN marks m USING (panel, series_id)
  WHERE o.date IS NOT NULL AND o.value IS NOT NULL AND isfinite(o.value)
    AND (m.snap IS NULL OR o.batch_id >= m.snap)
  QUALIFY row_number() OVER (PARTITION BY o.panel, o.series_id, o.date ORDER BY o.batch_id DESC, o.position DESC) = 1
), u AS (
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
), mult AS (
  SELECT panel, series_id,
         CASE WHEN lower(trim(units)) LIKE '%billions%' THEN 1000.0
              WHEN lower(trim(units)) LIKE '%millions%' THEN 1.0
              WHEN lower(trim(units)) LIKE '%thousands%' THEN 0.001 ELSE 1.0 END AS multiplier
  FROM u
), scaled AS (
  SELECT c.panel, c.series_id, c.date, c.value * coalesce(m.multiplier, 1.0) AS value
  FROM cur c LEFT JOIN mult m USING (panel, series_id)
  WHERE c.series_id IN ('WALCL', 'RRPONTSYD', 'WTREGEN')
), grid AS (
  SELECT panel, date,
    max(value) FILTER (WHERE series_id = 'WALCL') AS WALCL,
    max(value) FILTER (WHERE series_id = 'RRPONTSYD') AS RRPONTSYD,
    max(value) FILTER (WHERE series_id = 'WTREGEN') AS WTREGEN
  FROM scaled GROUP BY ALL
), filled AS (
  SELECT panel, date,
    last_value(WALCL IGNORE NULLS) OVER w AS WALCL,
    last_value(RRPONTSYD IGNORE NULLS) OVER w AS RRPONTSYD,
    last_value(WTREGEN IGNORE NULLS) OVER w AS WTREGEN
  FROM grid WINDOW w AS (PARTITION BY panel ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), net0 AS (
  SELECT *, WALCL - RRPONTSYD - WTREGEN AS net_liquidity_usa_millions FROM filled
  WHERE WALCL IS NOT NULL AND RRPONTSYD IS NOT NULL AND WTREGEN IS NOT NULL
), net AS (
  SELECT *, net_liquidity_usa_millions - lag(net_liquidity_usa_millions, 1) OVER w AS net_liquidity_usa_millions_d1,
            net_liquidity_usa_millions - lag(net_liquidity_usa_millions, 7) OVER w AS net_liquidity_usa_millions_w1
  FROM net0 WINDOW w AS (PARTITION BY panel ORDER BY date)
)
SELECT panel, date, net_liquidity_usa_millions,
       (row_number() OVER (PARTITION BY panel ORDER BY date DESC))::INTEGER AS recency
FROM net QUALIFY recency <= 5
