WITH marks AS (
  SELECT panel, series_id, max(batch_id) AS snap FROM observations WHERE is_snapshot GROUP BY ALL
), cur AS (
  SELECT o.panel, o.series_id, o.date, o.value FROM observations o LEFT JOIN marks m USING (panel, series_id)
  WHERE o.date IS NOT NULL AND o.value IS NOT NULL AND isfinite(o.value)
    AND (m.snap IS NULL OR o.batch_id >= m.snap)
  QUALIFY row_number() OVER (PARTITION BY o.panel, o.series_id, o.date ORDER BY o.batch_id DESC, o.position DESC) = 1
), grid AS (
  SELECT panel, date,
    max(value) FILTER (WHERE series_id = 'WALCL') AS WALCL,
    max(value) FILTER (WHERE series_id = 'RRPONTSYD') AS RRPONTSYD,
    max(value) FILTER (WHERE series_id = 'WTREGEN') AS WTREGEN,
    max(value) FILTER (WHERE series_id = 'ECBASSETSW') AS ECBASSETSW,
    max(value) FILTER (WHERE series_id = 'JPNASSETS') AS JPNASSETS,
    max(value) FILTER (WHERE series_id = 'DEXJPUS') AS DEXJPUS,
    max(value) FILTER (WHERE series_id = 'DEXUSEU') AS DEXUSEU
  FROM cur WHERE series_id IN ('WALCL', 'RRPONTSYD', 'WTREGEN', 'ECBASSETSW', 'JPNASSETS', 'DEXJPUS', 'DEXUSEU')
  GROUP BY ALL
), filled AS (
  SELECT panel, date,
    last_value(WALCL IGNORE NULLS) OVER w AS WALCL,
    last_value(RRPONTSYD IGNORE NULLS) OVER w AS RRPONTSYD,
    last_value(WTREGEN IGNORE NULLS) OVER w AS WTREGEN,
    last_value(ECBASSETSW IGNORE NULLS) OVER w AS ECBASSETSW,
    last_value(JPNASSETS IGNORE NULLS) OVER w AS JPNASSETS,
    last_value(DEXJPUS IGNORE NULLS) OVER w AS DEXJPUS,
    last_value(DEXUSEU IGNORE NULLS) OVER w AS DEXUSEU
  FROM grid
  WINDOW w AS (PARTITION BY panel ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT * FROM filled
WHERE WALCL IS NOT NULL AND RRPONTSYD IS NOT NULL AND WTREGEN IS NOT NULL AND ECBASSETSW IS NOT NULL
  AND JPNASSETS IS NOT NULL AND DEXJPUS IS NOT NULL AND DEXUSEU IS NOT NULL
