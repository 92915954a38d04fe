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
), dec AS (
    WITH RECURSIVE std AS (
      WITH features AS (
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
      ), m AS (
        SELECT * FROM features
        WHERE netliq_z252 IS NOT NULL AND gcb_z252 IS NOT NULL AND netliq_d1_z252 IS NOT NULL AND gcb_d1_z252 IS NOT NULL
      )
      SELECT panel, date,
        CASE WHEN max(netliq_z252) OVER p = min(netliq_z252) OVER p THEN 0.0 ELSE (netliq_z252 - avg(netliq_z252) OVER p) / stddev_pop(netliq_z252) OVER p END AS s_netliq_z252,
        CASE WHEN max(gcb_z252) OVER p = min(gcb_z252) OVER p THEN 0.0 ELSE (gcb_z252 - avg(gcb_z252) OVER p) / stddev_pop(gcb_z252) OVER p END AS s_gcb_z252,
        CASE WHEN max(netliq_d1_z252) OVER p = min(netliq_d1_z252) OVER p THEN 0.0 ELSE (netliq_d1_z252 - avg(netliq_d1_z252) OVER p) / stddev_pop(netliq_d1_z252) OVER p END AS s_netliq_d1_z252,
        CASE WHEN max(gcb_d1_z252) OVER p = min(gcb_d1_z252) OVER p THEN 0.0 ELSE (gcb_d1_z252 - avg(gcb_d1_z252) OVER p) / stddev_pop(gcb_d1_z252) OVER p END AS s_gcb_d1_z252
      FROM m WINDOW p AS (PARTITION BY panel)
    ), seq AS (
      SELECT panel, date, row_number() OVER (PARTITION BY panel ORDER BY date) AS t,
             s_netliq_z252 AS x1, s_gcb_z252 AS x2, s_netliq_d1_z252 AS x3, s_gcb_d1_z252 AS x4
      FROM std
    ), em AS (
      SELECT panel, date, t,
        -0.5 * ((x1 - 1) ^ 2 + (x2 - 1) ^ 2 + (x3 - 1) ^ 2 + (x4 - 1) ^ 2) - 2 * ln(2 * pi()) AS l0,
        -0.5 * (x1 ^ 2 + x2 ^ 2 + x3 ^ 2 + x4 ^ 2) - 2 * ln(2 * pi()) AS l1,
        -0.5 * ((x1 + 1) ^ 2 + (x2 + 1) ^ 2 + (x3 + 1) ^ 2 + (x4 + 1) ^ 2) - 2 * ln(2 * pi()) AS l2
      FROM seq
    ), emn AS (
      SELECT *, greatest(l0, l1, l2) AS m FROM em
    ), vit AS (
      SELECT panel, t, ln(1.0 / 3) + l0 AS d0, ln(1.0 / 3) + l1 AS d1, ln(1.0 / 3) + l2 AS d2,
             NULL::INTEGER AS p0, NULL::INTEGER AS p1, NULL::INTEGER AS p2
      FROM emn WHERE t = 1
      UNION ALL
      SELECT e.panel, e.t,
        greatest(v.d0 + ln(0.90), v.d1 + ln(0.05), v.d2 + ln(0.02)) + e.l0,
        greatest(v.d0 + ln(0.07), v.d1 + ln(0.90), v.d2 + ln(0.08)) + e.l1,
        greatest(v.d0 + ln(0.03), v.d1 + ln(0.05), v.d2 + ln(0.90)) + e.l2,
        CASE WHEN v.d0 + ln(0.90) >= v.d1 + ln(0.05) AND v.d0 + ln(0.90) >= v.d2 + ln(0.02) THEN 0
             WHEN v.d1 + ln(0.05) >= v.d2 + ln(0.02) THEN 1 ELSE 2 END,
        CASE WHEN v.d0 + ln(0.07) >= v.d1 + ln(0.90) AND v.d0 + ln(0.07) >= v.d2 + ln(0.08) THEN 0
             WHEN v.d1 + ln(0.90) >= v.d2 + ln(0.08) THEN 1 ELSE 2 END,
        CASE WHEN v.d0 + ln(0.03) >= v.d1 + ln(0.05) AND v.d0 + ln(0.03) >= v.d2 + ln(0.90) THEN 0
             WHEN v.d1 + ln(0.05) >= v.d2 + ln(0.90) THEN 1 ELSE 2 END
      FROM vit v JOIN emn e ON e.panel = v.panel AND e.t = v.t + 1
    ), last AS (
      SELECT v.panel, v.t,
             CASE WHEN d0 >= d1 AND d0 >= d2 THEN 0 WHEN d1 >= d2 THEN 1 ELSE 2 END AS state
      FROM vit v JOIN (SELECT panel, max(t) AS n FROM seq GROUP BY panel) l ON v.panel = l.panel AND v.t = l.n
    ), path AS (
      SELECT panel, t, state FROM last
      UNION ALL
      SELECT p.panel, p.t - 1, CASE p.state WHEN 0 THEN v.p0 WHEN 1 THEN v.p1 ELSE v.p2 END
      FROM path p JOIN vit v ON v.panel = p.panel AND v.t = p.t
      WHERE p.t > 1
    )
    SELECT s.panel, s.date, p.state::INTEGER AS state FROM seq s JOIN path p USING (panel, t)
), post AS (
    WITH RECURSIVE std AS (
      WITH features AS (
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
      ), m AS (
        SELECT * FROM features
        WHERE netliq_z252 IS NOT NULL AND gcb_z252 IS NOT NULL AND netliq_d1_z252 IS NOT NULL AND gcb_d1_z252 IS NOT NULL
      )
      SELECT panel, date,
        CASE WHEN max(netliq_z252) OVER p = min(netliq_z252) OVER p THEN 0.0 ELSE (netliq_z252 - avg(netliq_z252) OVER p) / stddev_pop(netliq_z252) OVER p END AS s_netliq_z252,
        CASE WHEN max(gcb_z252) OVER p = min(gcb_z252) OVER p THEN 0.0 ELSE (gcb_z252 - avg(gcb_z252) OVER p) / stddev_pop(gcb_z252) OVER p END AS s_gcb_z252,
        CASE WHEN max(netliq_d1_z252) OVER p = min(netliq_d1_z252) OVER p THEN 0.0 ELSE (netliq_d1_z252 - avg(netliq_d1_z252) OVER p) / stddev_pop(netliq_d1_z252) OVER p END AS s_netliq_d1_z252,
        CASE WHEN max(gcb_d1_z252) OVER p = min(gcb_d1_z252) OVER p THEN 0.0 ELSE (gcb_d1_z252 - avg(gcb_d1_z252) OVER p) / stddev_pop(gcb_d1_z252) OVER p END AS s_gcb_d1_z252
      FROM m WINDOW p AS (PARTITION BY panel)
    ), seq AS (
      SELECT panel, date, row_number() OVER (PARTITION BY panel ORDER BY date) AS t,
             s_netliq_z252 AS x1, s_gcb_z252 AS x2, s_netliq_d1_z252 AS x3, s_gcb_d1_z252 AS x4
      FROM std
    ), em AS (
      SELECT panel, date, t,
        -0.5 * ((x1 - 1) ^ 2 + (x2 - 1) ^ 2 + (x3 - 1) ^ 2 + (x4 - 1) ^ 2) - 2 * ln(2 * pi()) AS l0,
        -0.5 * (x1 ^ 2 + x2 ^ 2 + x3 ^ 2 + x4 ^ 2) - 2 * ln(2 * pi()) AS l1,
        -0.5 * ((x1 + 1) ^ 2 + (x2 + 1) ^ 2 + (x3 + 1) ^ 2 + (x4 + 1) ^ 2) - 2 * ln(2 * pi()) AS l2
      FROM seq
    ), emn AS (
      SELECT *, greatest(l0, l1, l2) AS m FROM em
    ), fwd AS (
      SELECT panel, t, a0 / (a0 + a1 + a2) AS a0, a1 / (a0 + a1 + a2) AS a1, a2 / (a0 + a1 + a2) AS a2,
             m + ln(a0 + a1 + a2) AS ll
      FROM (SELECT panel, t, m, exp(l0 - m) / 3 AS a0, exp(l1 - m) / 3 AS a1, exp(l2 - m) / 3 AS a2 FROM emn WHERE t = 1)
      UNION ALL
      SELECT panel, t, n0 / (n0 + n1 + n2), n1 / (n0 + n1 + n2), n2 / (n0 + n1 + n2), ll + m + ln(n0 + n1 + n2)
      FROM (
        SELECT e.panel, e.t, e.m, f.ll,
          exp(e.l0 - e.m) * (f.a0 * 0.90 + f.a1 * 0.05 + f.a2 * 0.02) AS n0,
          exp(e.l1 - e.m) * (f.a0 * 0.07 + f.a1 * 0.90 + f.a2 * 0.08) AS n1,
          exp(e.l2 - e.m) * (f.a0 * 0.03 + f.a1 * 0.05 + f.a2 * 0.90) AS n2
        FROM fwd f JOIN emn e ON e.panel = f.panel AND e.t = f.t + 1
      )
    ), last AS (
      SELECT panel, max(t) AS n FROM seq GROUP BY panel
    ), bwd AS (
      SELECT e.panel, e.t, 1.0 / 3 AS b0, 1.0 / 3 AS b1, 1.0 / 3 AS b2
      FROM emn e JOIN last l ON e.panel = l.panel AND e.t = l.n
      UNION ALL
      SELECT panel, t, c0 / (c0 + c1 + c2), c1 / (c0 + c1 + c2), c2 / (c0 + c1 + c2)
      FROM (
        SELECT e.panel, e.t,
          0.90 * n.w0 + 0.07 * n.w1 + 0.03 * n.w2 AS c0,
          0.05 * n.w0 + 0.90 * n.w1 + 0.05 * n.w2 AS c1,
          0.02 * n.w0 + 0.08 * n.w1 + 0.90 * n.w2 AS c2
        FROM (
          SELECT b.panel, b.t, exp(e.l0 - e.m) * b.b0 AS w0, exp(e.l1 - e.m) * b.b1 AS w1, exp(e.l2 - e.m) * b.b2 AS w2
          FROM bwd b JOIN emn e ON e.panel = b.panel AND e.t = b.t
        ) n JOIN emn e ON e.panel = n.panel AND e.t = n.t - 1
      )
    )
    SELECT s.panel, s.date,
           f.a0 * b.b0 / (f.a0 * b.b0 + f.a1 * b.b1 + f.a2 * b.b2) AS p0,
           f.a1 * b.b1 / (f.a0 * b.b0 + f.a1 * b.b1 + f.a2 * b.b2) AS p1,
           f.a2 * b.b2 / (f.a0 * b.b0 + f.a1 * b.b1 + f.a2 * b.b2) AS p2
    FROM seq s JOIN fwd f USING (panel, t) JOIN bwd b USING (panel, t)
), lab AS (
  SELECT d.panel, d.date, d.state, p.p0, p.p1, p.p2,
         f.netliq_z252, f.gcb_z252, f.netliq_d1_z252, f.gcb_d1_z252
  FROM dec d JOIN post p USING (panel, date) JOIN feat f USING (panel, date)
), sc AS (
  SELECT panel, state, avg(netliq_z252) + avg(gcb_z252) AS score FROM lab GROUP BY ALL
), allst AS (
  SELECT DISTINCT panel, unnest([0, 1, 2]) AS state FROM lab
), rk AS (
  SELECT a.panel, a.state,
         (row_number() OVER (PARTITION BY a.panel ORDER BY s.score IS NULL, s.score DESC, a.state) - 1)::INTEGER AS regime
  FROM allst a LEFT JOIN sc s USING (panel, state)
), ord AS (
  SELECT panel, max(state) FILTER (WHERE regime = 0) AS s0, max(state) FILTER (WHERE regime = 1) AS s1,
         max(state) FILTER (WHERE regime = 2) AS s2
  FROM rk GROUP BY panel
), ordered AS (
  SELECT l.*, r.regime,
         CASE o.s0 WHEN 0 THEN l.p0 WHEN 1 THEN l.p1 ELSE l.p2 END AS p_regime_0,
         CASE o.s1 WHEN 0 THEN l.p0 WHEN 1 THEN l.p1 ELSE l.p2 END AS p_regime_1,
         CASE o.s2 WHEN 0 THEN l.p0 WHEN 1 THEN l.p1 ELSE l.p2 END AS p_regime_2
  FROM lab l JOIN rk r USING (panel, state) JOIN ord o USING (panel)
)
SELECT panel, date, state, regime, p_regime_0, p_regime_1, p_regime_2 FROM ordered
