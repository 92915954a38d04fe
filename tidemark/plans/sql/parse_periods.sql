WITH sp AS (
  SELECT payload_id, body::JSON AS j FROM landed_payloads
  WHERE status = 200 AND upper(trim(source)) IN ('ECB', 'BIS') AND json_valid(body)
), dims AS (
  SELECT payload_id, j, unnest(json_extract(j, '$.structure.dimensions.observation[*]')) AS d,
         generate_subscripts(json_extract(j, '$.structure.dimensions.observation[*]'), 1) - 1 AS i
  FROM sp
), tdim AS (
  SELECT payload_id, any_value(j) AS j, min(i) AS t FROM dims
  WHERE json_extract_string(d, '$.id') IN ('TIME_PERIOD', 'TIME', 'PERIOD') GROUP BY payload_id
), sdmx_labels AS (
  SELECT unnest(json_extract_string(json_extract(j, '$.structure.dimensions.observation[' || t || ']'), '$.values[*].id')) AS label
  FROM tdim
), ip AS (
  SELECT body::JSON AS j FROM landed_payloads
  WHERE status = 200 AND upper(trim(source)) = 'IMF' AND json_valid(body)
), s0 AS (
  SELECT json_extract(j, '$.CompactData.DataSet.Series') AS sv FROM ip
), s1 AS (
  SELECT unnest(CASE WHEN json_type(sv) = 'ARRAY' THEN json_extract(sv, '$[*]') WHEN sv IS NOT NULL THEN [sv] END) AS s FROM s0
), o0 AS (
  SELECT json_extract(s, '$.Obs') AS ov FROM s1
), o1 AS (
  SELECT unnest(CASE WHEN json_type(ov) = 'ARRAY' THEN json_extract(ov, '$[*]') WHEN ov IS NOT NULL THEN [ov] END) AS o FROM o0
), imf_labels AS (
  SELECT CASE WHEN json_type(pv) = 'VARCHAR' THEN pv ->> '$' WHEN json_type(pv) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN pv::VARCHAR END AS label
  FROM (SELECT CASE WHEN json_extract(o, '$."@TIME_PERIOD"') IS NOT NULL THEN json_extract(o, '$."@TIME_PERIOD"')
                    ELSE json_extract(o, '$.TIME_PERIOD') END AS pv FROM o1)
), labels AS (
  SELECT label FROM sdmx_labels UNION SELECT label FROM imf_labels
)
SELECT label,
  CASE WHEN regexp_full_match(label, '[0-9]{4}') THEN try_strptime(label || '-01-01', '%Y-%m-%d')
       WHEN regexp_full_match(label, '[0-9]{4}-[0-9]{2}') THEN try_strptime(label || '-01', '%Y-%m-%d')
       WHEN regexp_full_match(label, '[0-9]{4}-Q[1-4]') THEN make_timestamp(left(label, 4)::INT, (right(label, 1)::INT - 1) * 3 + 1, 1, 0, 0, 0)
       WHEN regexp_full_match(label, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(label, '%Y-%m-%d') END AS period_start
FROM labels WHERE label IS NOT NULL
