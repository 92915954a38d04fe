WITH feat AS (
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
  ), grid5 AS (
    SELECT panel, date,
      max(value) FILTER (WHERE series_id = 'WALCL') AS WALCL,
      max(value) FILTER (WHERE series_id = 'ECBASSETSW') AS ECBASSETSW,
      max(value) FILTER (WHERE series_id = 'JPNASSETS') AS JPNASSETS,
      max(value) FILTER (WHERE series_id = 'DEXUSEU') AS DEXUSEU,
      max(value) FILTER (WHERE series_id = 'DEXJPUS') AS DEXJPUS
    FROM cur WHERE series_id IN ('WALCL', 'ECBASSETSW', 'JPNASSETS', 'DEXUSEU', 'DEXJPUS') GROUP BY ALL
  ), filled5 AS (
    SELECT panel, date,
      last_value(WALCL IGNORE NULLS) OVER w AS WALCL,
      last_value(ECBASSETSW IGNORE NULLS) OVER w AS ECBASSETSW,
      last_value(JPNASSETS IGNORE NULLS) OVER w AS JPNASSETS,
      last_value(DEXUSEU IGNORE NULLS) OVER w AS DEXUSEU,
      last_value(DEXJPUS IGNORE NULLS) OVER w AS DEXJPUS
    FROM grid5 WINDOW w AS (PARTITION BY panel ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
  ), usd AS (
    SELECT panel, date, WALCL AS fed_usd_millions, ECBASSETSW * DEXUSEU AS ecb_usd_millions,
           JPNASSETS * 100 / nullif(DEXJPUS, 0) AS boj_usd_millions,
           DEXUSEU AS usd_per_eur, DEXJPUS AS jpy_per_usd
    FROM filled5
    WHERE WALCL IS NOT NULL AND ECBASSETSW IS NOT NULL AND JPNASSETS IS NOT NULL AND DEXUSEU IS NOT NULL AND DEXJPUS IS NOT NULL
  ), cba0 AS (
    SELECT *, fed_usd_millions + ecb_usd_millions + boj_usd_millions AS global_cb_assets_usd_millions FROM usd
  ), cba AS (
    SELECT panel, date, fed_usd_millions, ecb_usd_millions, boj_usd_millions, global_cb_assets_usd_millions,
           global_cb_assets_usd_millions - lag(global_cb_assets_usd_millions, 1) OVER w AS global_cb_assets_usd_d1,
           global_cb_assets_usd_millions - lag(global_cb_assets_usd_millions, 7) OVER w AS global_cb_assets_usd_w1,
           usd_per_eur, jpy_per_usd
    FROM cba0 WINDOW w AS (PARTITION BY panel ORDER BY date)
  ), j AS (
    SELECT n.panel, n.date, n.net_liquidity_usa_millions, n.net_liquidity_usa_millions_d1, n.net_liquidity_usa_millions_w1,
           c.global_cb_assets_usd_millions, c.global_cb_assets_usd_d1, c.global_cb_assets_usd_w1, c.usd_per_eur, c.jpy_per_usd
    FROM net n JOIN cba c USING (panel, date)
  )
  SELECT panel, date, net_liquidity_usa_millions, net_liquidity_usa_millions_d1, net_liquidity_usa_millions_w1,
    global_cb_assets_usd_millions, global_cb_assets_usd_d1, global_cb_assets_usd_w1, usd_per_eur, jpy_per_usd,
    net_liquidity_usa_millions / nullif(lag(net_liquidity_usa_millions, 1) OVER w, 0) - 1 AS netliq_d1_pct,
    net_liquidity_usa_millions / nullif(lag(net_liquidity_usa_millions, 7) OVER w, 0) - 1 AS netliq_w1_pct,
    global_cb_assets_usd_millions / nullif(lag(global_cb_assets_usd_millions, 1) OVER w, 0) - 1 AS gcb_d1_pct,
    global_cb_assets_usd_millions / nullif(lag(global_cb_assets_usd_millions, 7) OVER w, 0) - 1 AS gcb_w1_pct,
    CASE WHEN count(net_liquidity_usa_millions) OVER w90 = 90 AND max(net_liquidity_usa_millions) OVER w90 > min(net_liquidity_usa_millions) OVER w90 THEN (net_liquidity_usa_millions - avg(net_liquidity_usa_millions) OVER w90) / stddev_pop(net_liquidity_usa_millions) OVER w90 END AS netliq_z90,
    CASE WHEN count(global_cb_assets_usd_millions) OVER w90 = 90 AND max(global_cb_assets_usd_millions) OVER w90 > min(global_cb_assets_usd_millions) OVER w90 THEN (global_cb_assets_usd_millions - avg(global_cb_assets_usd_millions) OVER w90) / stddev_pop(global_cb_assets_usd_millions) OVER w90 END AS gcb_z90,
    CASE WHEN count(net_liquidity_usa_millions_d1) OVER w90 = 90 AND max(net_liquidity_usa_millions_d1) OVER w90 > min(net_liquidity_usa_millions_d1) OVER w90 THEN (net_liquidity_usa_millions_d1 - avg(net_liquidity_usa_millions_d1) OVER w90) / stddev_pop(net_liquidity_usa_millions_d1) OVER w90 END AS netliq_d1_z90,
    CASE WHEN count(global_cb_assets_usd_d1) OVER w90 = 90 AND max(global_cb_assets_usd_d1) OVER w90 > min(global_cb_assets_usd_d1) OVER w90 THEN (global_cb_assets_usd_d1 - avg(global_cb_assets_usd_d1) OVER w90) / stddev_pop(global_cb_assets_usd_d1) OVER w90 END AS gcb_d1_z90,
    CASE WHEN count(net_liquidity_usa_millions) OVER w252 = 252 AND max(net_liquidity_usa_millions) OVER w252 > min(net_liquidity_usa_millions) OVER w252 THEN (net_liquidity_usa_millions - avg(net_liquidity_usa_millions) OVER w252) / stddev_pop(net_liquidity_usa_millions) OVER w252 END AS netliq_z252,
    CASE WHEN count(global_cb_assets_usd_millions) OVER w252 = 252 AND max(global_cb_assets_usd_millions) OVER w252 > min(global_cb_assets_usd_millions) OVER w252 THEN (global_cb_assets_usd_millions - avg(global_cb_assets_usd_millions) OVER w252) / stddev_pop(global_cb_assets_usd_millions) OVER w252 END AS gcb_z252,
    CASE WHEN count(net_liquidity_usa_millions_d1) OVER w252 = 252 AND max(net_liquidity_usa_millions_d1) OVER w252 > min(net_liquidity_usa_millions_d1) OVER w252 THEN (net_liquidity_usa_millions_d1 - avg(net_liquidity_usa_millions_d1) OVER w252) / stddev_pop(net_liquidity_usa_millions_d1) OVER w252 END AS netliq_d1_z252,
    CASE WHEN count(global_cb_assets_usd_d1) OVER w252 = 252 AND max(global_cb_assets_usd_d1) OVER w252 > min(global_cb_assets_usd_d1) OVER w252 THEN (global_cb_assets_usd_d1 - avg(global_cb_assets_usd_d1) OVER w252) / stddev_pop(global_cb_assets_usd_d1) OVER w252 END AS gcb_d1_z252,
    CASE WHEN count(net_liquidity_usa_millions) OVER w90 = 90 THEN (len(list_filter(list(net_liquidity_usa_millions) OVER w90, lambda x: x < net_liquidity_usa_millions)) + (len(list_filter(list(net_liquidity_usa_millions) OVER w90, lambda x: x = net_liquidity_usa_millions)) + 1) / 2.0) / 90 END AS netliq_pct90,
    CASE WHEN count(global_cb_assets_usd_millions) OVER w90 = 90 THEN (len(list_filter(list(global_cb_assets_usd_millions) OVER w90, lambda x: x < global_cb_assets_usd_millions)) + (len(list_filter(list(global_cb_assets_usd_millions) OVER w90, lambda x: x = global_cb_assets_usd_millions)) + 1) / 2.0) / 90 END AS gcb_pct90,
    CASE WHEN count(net_liquidity_usa_millions) OVER w252 = 252 THEN (len(list_filter(list(net_liquidity_usa_millions) OVER w252, lambda x: x < net_liquidity_usa_millions)) + (len(list_filter(list(net_liquidity_usa_millions) OVER w252, lambda x: x = net_liquidity_usa_millions)) + 1) / 2.0) / 252 END AS netliq_pct252,
    CASE WHEN count(global_cb_assets_usd_millions) OVER w252 = 252 THEN (len(list_filter(list(global_cb_assets_usd_millions) OVER w252, lambda x: x < global_cb_assets_usd_millions)) + (len(list_filter(list(global_cb_assets_usd_millions) OVER w252, lambda x: x = global_cb_assets_usd_millions)) + 1) / 2.0) / 252 END AS gcb_pct252
  FROM j
  WINDOW w AS (PARTITION BY panel ORDER BY date),
         w90 AS (PARTITION BY panel ORDER BY date ROWS BETWEEN 89 PRECEDING AND CURRENT ROW),
         w252 AS (PARTITION BY panel ORDER BY date ROWS BETWEEN 251 PRECEDING AND CURRENT ROW)
), rows AS (
  SELECT panel, date,
    CASE WHEN max(netliq_d1_z252) OVER p = min(netliq_d1_z252) OVER p THEN 0.0 ELSE (netliq_d1_z252 - avg(netliq_d1_z252) OVER p) / stddev_pop(netliq_d1_z252) OVER p END AS s_netliq_d1_z252,
    CASE WHEN max(gcb_d1_z252) OVER p = min(gcb_d1_z252) OVER p THEN 0.0 ELSE (gcb_d1_z252 - avg(gcb_d1_z252) OVER p) / stddev_pop(gcb_d1_z252) OVER p END AS s_gcb_d1_z252,
    CASE WHEN max(netliq_pct252) OVER p = min(netliq_pct252) OVER p THEN 0.0 ELSE (netliq_pct252 - avg(netliq_pct252) OVER p) / stddev_pop(netliq_pct252) OVER p END AS s_netliq_pct252,
    CASE WHEN max(gcb_pct252) OVER p = min(gcb_pct252) OVER p THEN 0.0 ELSE (gcb_pct252 - avg(gcb_pct252) OVER p) / stddev_pop(gcb_pct252) OVER p END AS s_gcb_pct252,
    CASE WHEN max(netliq_z252) OVER p = min(netliq_z252) OVER p THEN 0.0 ELSE (netliq_z252 - avg(netliq_z252) OVER p) / stddev_pop(netliq_z252) OVER p END AS s_netliq_z252,
    CASE WHEN max(gcb_z252) OVER p = min(gcb_z252) OVER p THEN 0.0 ELSE (gcb_z252 - avg(gcb_z252) OVER p) / stddev_pop(gcb_z252) OVER p END AS s_gcb_z252
  FROM feat
  WHERE netliq_d1_z252 IS NOT NULL AND isfinite(netliq_d1_z252) AND gcb_d1_z252 IS NOT NULL AND isfinite(gcb_d1_z252) AND netliq_pct252 IS NOT NULL AND isfinite(netliq_pct252) AND gcb_pct252 IS NOT NULL AND isfinite(gcb_pct252) AND netliq_z252 IS NOT NULL AND isfinite(netliq_z252) AND gcb_z252 IS NOT NULL AND isfinite(gcb_z252)
  WINDOW p AS (PARTITION BY panel)
), lg AS (
  SELECT panel, date, -0.5 * ((s_netliq_d1_z252 - (1)) ^ 2 + (s_gcb_d1_z252 - (1)) ^ 2 + (s_netliq_pct252 - (1)) ^ 2 + (s_gcb_pct252 - (1)) ^ 2 + (s_netliq_z252 - (1)) ^ 2 + (s_gcb_z252 - (1)) ^ 2) AS g0, -0.5 * ((s_netliq_d1_z252 - (0)) ^ 2 + (s_gcb_d1_z252 - (0)) ^ 2 + (s_netliq_pct252 - (0)) ^ 2 + (s_gcb_pct252 - (0)) ^ 2 + (s_netliq_z252 - (0)) ^ 2 + (s_gcb_z252 - (0)) ^ 2) AS g1, -0.5 * ((s_netliq_d1_z252 - (-1)) ^ 2 + (s_gcb_d1_z252 - (-1)) ^ 2 + (s_netliq_pct252 - (-1)) ^ 2 + (s_gcb_pct252 - (-1)) ^ 2 + (s_netliq_z252 - (-1)) ^ 2 + (s_gcb_z252 - (-1)) ^ 2) AS g2 FROM rows
), pr AS (
  SELECT panel, date,
         exp(g0 - greatest(g0, g1, g2)) AS e0, exp(g1 - greatest(g0, g1, g2)) AS e1, exp(g2 - greatest(g0, g1, g2)) AS e2
  FROM lg
)
SELECT panel, date,
       (CASE WHEN e0 / (e0 + e1 + e2) >= e1 / (e0 + e1 + e2) AND e0 / (e0 + e1 + e2) >= e2 / (e0 + e1 + e2) THEN 0
             WHEN e1 / (e0 + e1 + e2) >= e2 / (e0 + e1 + e2) THEN 1 ELSE 2 END)::INTEGER AS component,
       e0 / (e0 + e1 + e2) AS p0, e1 / (e0 + e1 + e2) AS p1, e2 / (e0 + e1 + e2) AS p2
FROM pr
