-- Per year, agency files by how they report drug arrests (total code, parts only, total 0 with parts) and their counts.
WITH decoded AS (
  SELECT file_name, year, line_no,
         list_aggregate(list_transform(range(0, least(octet_length(line), 436)),
                        lambda i: chr(('0x' || substr(hex(line), 2 * i + 1, 2))::INTEGER)), 'string_agg', '') AS t
  FROM agency_lines WHERE octet_length(line) >= 25 AND year BETWEEN 2015 AND 2022
),
records AS (
  SELECT d.file_name, d.year, d.line_no, j.juris_name AS state, substr(d.t, 4, 7) AS agency,
         rtrim(substr(d.t, 23, 3), ' ') AS offence,
         (SELECT COALESCE(SUM(CASE WHEN regexp_full_match(trim(substr(d.t, 41 + 9 * k, 9)), '[+-]?[0-9]+')
                                   THEN CAST(trim(substr(d.t, 41 + 9 * k, 9)) AS BIGINT) ELSE 0 END), 0)
          FROM range(0, 44) r(k)) AS cnt
  FROM decoded d JOIN jurisdictions j ON j.kind = 'state' AND j.asr_code = substr(d.t, 2, 2)
  WHERE substr(d.t, 1, 1) = '3' AND rtrim(substr(d.t, 23, 3), ' ') IN ('18', '180', '185')
),
last AS (
  SELECT file_name, year, state, agency, offence, arg_max(cnt, line_no) AS cnt
  FROM records GROUP BY ALL
),
per_agency AS (
  SELECT file_name, year, state, agency,
         MAX(cnt) FILTER (WHERE offence = '18') AS total,
         COALESCE(MAX(cnt) FILTER (WHERE offence = '180'), 0) + COALESCE(MAX(cnt) FILTER (WHERE offence = '185'), 0) AS parts
  FROM last GROUP BY ALL
)
SELECT CAST(year AS INTEGER) AS year,
       CASE WHEN total IS NULL THEN 'parts_only' WHEN total = 0 AND parts > 0 THEN 'total_zero_parts' ELSE 'total' END AS pattern,
       COUNT(*)::BIGINT AS agencies, SUM(COALESCE(total, parts))::BIGINT AS arrests
FROM per_agency GROUP BY 1, 2
