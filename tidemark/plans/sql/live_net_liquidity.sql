WITH won AS (
  SELECT series_id, read_at, arg_max(value, reading_id) AS value
  FROM intraday_readings
  WHERE series_id IN ('WALCL', 'RRPONTSYD', 'WTREGEN') AND read_at IS NOT NULL AND value IS NOT NULL AND isfinite(value)
  GROUP BY ALL
), moments AS (
  SELECT read_at,
    max(value) FILTER (WHERE series_id = 'WALCL') AS a,
    max(value) FILTER (WHERE series_id = 'RRPONTSYD') AS r,
    max(value) FILTER (WHERE series_id = 'WTREGEN') AS t
  FROM won GROUP BY ALL
), net AS (
  SELECT read_at, last_value(a IGNORE NULLS) OVER w - last_value(r IGNORE NULLS) OVER w - last_value(t IGNORE NULLS) OVER w AS net
  FROM moments WINDOW w AS (ORDER BY read_at ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT date_trunc('hour', read_at) AS hour, arg_min(net, read_at) AS open, max(net) AS high, min(net) AS low,
       arg_max(net, read_at) AS close, count(*) AS n_moments
FROM net WHERE net IS NOT NULL GROUP BY ALL
