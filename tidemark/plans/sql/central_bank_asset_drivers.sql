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
), steps AS (
  SELECT panel, date, WALCL AS f1, ECBASSETSW AS e1, DEXUSEU AS u1, JPNASSETS AS b1, 100 / nullif(DEXJPUS, 0) AS y1,
         lag(date) OVER w AS before, lag(WALCL) OVER w AS f0, lag(ECBASSETSW) OVER w AS e0, lag(DEXUSEU) OVER w AS u0,
         lag(JPNASSETS) OVER w AS b0, lag(100 / nullif(DEXJPUS, 0)) OVER w AS y0
  FROM filled5
  WHERE WALCL IS NOT NULL AND ECBASSETSW IS NOT NULL AND JPNASSETS IS NOT NULL AND DEXUSEU IS NOT NULL AND DEXJPUS IS NOT NULL
  WINDOW w AS (PARTITION BY panel ORDER BY date)
)
SELECT panel, year(date)::INT AS year, month(date)::INT AS month,
  sum(f1 - f0) AS fed_growth,
  sum((e1 - e0) * (u1 + u0) / 2) AS ecb_growth,
  sum((u1 - u0) * (e1 + e0) / 2) AS ecb_currency,
  CASE WHEN bool_and(y1 IS NOT NULL AND y0 IS NOT NULL) THEN sum((b1 - b0) * (y1 + y0) / 2) END AS boj_growth,
  CASE WHEN bool_and(y1 IS NOT NULL AND y0 IS NOT NULL) THEN sum((y1 - y0) * (b1 + b0) / 2) END AS boj_currency,
  CASE WHEN bool_and(y1 IS NOT NULL AND y0 IS NOT NULL) THEN sum(f1 + e1 * u1 + b1 * y1 - f0 - e0 * u0 - b0 * y0) END AS total_change
FROM steps WHERE before IS NOT NULL GROUP BY ALL
