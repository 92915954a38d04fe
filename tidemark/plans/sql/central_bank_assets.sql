WITH marks AS (
  SELECT panel, series_id, max(batch_id) AS snap FROM observations WHERE is_snapshot GROUP BY ALL
), cur AS (
  SELECT o.panel, o.series_id, o.date, o.value FROM observations o LEFT JOIN marks m USING (panel, series_id)
  WHERE o.date IS NOT NULL AND o.value IS NOT NULL AND isfinite(o.value)
    AND (m.snap IS NULL OR o.batch_id >= m.snap)
  QUALIFY row_number() OVER (PARTITION BY o.panel, o.series_id, o.date ORDER BY o.batch_id DESC, o.position DESC) = 1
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
)
SELECT * FROM cba
