-- Agency lines of at least 25 bytes sliced into fields; every byte decoded as Latin-1.
WITH decoded AS (
  SELECT line_id, file_name, year, line_no,
         list_aggregate(list_transform(range(0, octet_length(line)),
                        lambda i: chr(('0x' || substr(hex(line), 2 * i + 1, 2))::INTEGER)), 'string_agg', '') AS t
  FROM agency_lines WHERE octet_length(line) >= 25
),
counters AS (
  SELECT line_id, SUM(CASE WHEN regexp_full_match(trim(f), '[+-]?[0-9]+') THEN CAST(trim(f) AS BIGINT) ELSE 0 END) AS total
  FROM (SELECT line_id, substr(t, 41 + 9 * k, 9) AS f FROM decoded, range(0, 44) r(k))
  GROUP BY line_id
)
SELECT d.line_id, d.file_name, CAST(d.year AS INTEGER) AS year, CAST(d.line_no AS INTEGER) AS line_no,
       substr(d.t, 1, 1) AS record_type, substr(d.t, 2, 2) AS state_code, substr(d.t, 4, 7) AS agency,
       rtrim(substr(d.t, 23, 3), ' ') AS offence, NULLIF(trim(substr(d.t, 437), ' '), '') AS agency_name,
       COALESCE(c.total, 0)::BIGINT AS counter_total
FROM decoded d LEFT JOIN counters c USING (line_id)
