-- Agency-record totals for 2015-2019 followed by report-sheet totals for 2020-2022, each with its source.
WITH asr AS (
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
             COALESCE(MAX(cnt) FILTER (WHERE offence = '18'),
                      COALESCE(MAX(cnt) FILTER (WHERE offence = '180'), 0) + COALESCE(MAX(cnt) FILTER (WHERE offence = '185'), 0)) AS n
      FROM last GROUP BY ALL
    )
    SELECT state, CAST(year AS INTEGER) AS year, SUM(n)::BIGINT AS drug_arrests, 'ASR' AS source
    FROM per_agency GROUP BY state, year
),
t69 AS (
    WITH r AS (SELECT DISTINCT file_name, row_no, year, cells FROM report_rows WHERE year BETWEEN 2015 AND 2022),
    staged AS (
      SELECT file_name, row_no, year,
             regexp_replace(cells[1], '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS trimmed,
             NULLIF(upper(regexp_replace(regexp_replace(cells[1], '[0-9,]', '', 'g'), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')), '') AS cleaned,
             COALESCE(contains(cells[2], 'Total all ages'), false) AS is_total,
             regexp_replace(cells[23], '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS count_text
      FROM r
    ),
    sections AS (
      SELECT *, last_value(CASE WHEN trimmed IS NOT NULL AND trimmed <> ''
                                     AND trimmed NOT IN ('State', 'Table 69', 'Arrests', 'by State, ' || CAST(year AS VARCHAR))
                                     AND cleaned IS NOT NULL AND NOT starts_with(cleaned, 'NOTE') AND NOT starts_with(cleaned, 'DOES')
                                THEN cleaned END IGNORE NULLS)
                  OVER (PARTITION BY file_name ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS section
      FROM staged
    )
    SELECT j.juris_name AS state, CAST(s.year AS INTEGER) AS year,
           SUM(COALESCE(CASE WHEN regexp_full_match(count_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                             THEN CAST(trunc(CAST(count_text AS DOUBLE)) AS BIGINT) END, 0))::BIGINT AS drug_arrests,
           'Table69' AS source
    FROM sections s JOIN jurisdictions j ON j.kind = 'state' AND upper(j.juris_name) = s.section
    WHERE s.is_total
    GROUP BY 1, 2
)
SELECT state, year, drug_arrests, source FROM asr WHERE year BETWEEN 2015 AND 2019
UNION ALL
SELECT state, year, drug_arrests, source FROM t69 WHERE year BETWEEN 2020 AND 2022
