WITH marks AS (
  SELECT panel, series_id, max(batch_id) AS snap FROM observations WHERE is_snapshot GROUP BY ALL
), cur AS (
  SELECT o.panel, o.series_id, o.date FROM observations o LEFT JOIN marks m USING (panel, series_id)
  WHERE o.date IS NOT NULL AND o.value IS NOT NULL AND isfinite(o.value)
    AND (m.snap IS NULL OR o.batch_id >= m.snap)
    AND o.series_id IN ('WALCL', 'RRPONTSYD', 'WTREGEN', 'ECBASSETSW', 'JPNASSETS', 'DEXJPUS', 'DEXUSEU')
), l AS (
  SELECT panel, series_id, max(date) AS last_date FROM cur GROUP BY ALL
)
SELECT panel, series_id, last_date, max(last_date) OVER (PARTITION BY panel) AS panel_last_date,
       date_diff('day', timezone('UTC', last_date)::DATE, timezone('UTC', max(last_date) OVER (PARTITION BY panel))::DATE)::INTEGER AS lag_days
FROM l
