-- Agency-record, report-sheet and payload counts per state and year, with their spread and how many are present.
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
),
api_rows AS (
    WITH lists AS (
      SELECT payload_id, state_abbr,
             CASE WHEN json_type(body) = 'ARRAY' THEN from_json(body, '["JSON"]')
                  WHEN json_type(body) = 'OBJECT' AND json_type(body, '$.data') = 'ARRAY'
                       THEN from_json(json_extract(body, '$.data'), '["JSON"]') END AS elems
      FROM arrest_payloads WHERE json_valid(body)
    ),
    elements AS (
      SELECT payload_id, state_abbr, generate_subscripts(elems, 1) - 1 AS record_no, unnest(elems) AS e
      FROM lists WHERE elems IS NOT NULL
    ),
    objects AS (
      SELECT payload_id, state_abbr, CAST(record_no AS INTEGER) AS record_no, e,
             json_type(e, '$.year') AS ty, json_type(e, '$.data_year') AS td
      FROM elements WHERE json_type(e) = 'OBJECT'
    ),
    measured AS (
      SELECT payload_id, state_abbr, record_no,
             CASE WHEN ty IS NOT NULL AND ty <> 'NULL'
                       AND NOT (ty IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND CAST(json_extract_string(e, '$.year') AS DOUBLE) = 0)
                       AND NOT (ty = 'BOOLEAN' AND json_extract_string(e, '$.year') = 'false')
                       AND NOT (ty = 'VARCHAR' AND json_extract_string(e, '$.year') = '')
                  THEN TRY_CAST(json_extract_string(e, '$.year') AS INTEGER)
                  WHEN td IS NOT NULL AND td <> 'NULL'
                       AND NOT (td IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND CAST(json_extract_string(e, '$.data_year') AS DOUBLE) = 0)
                       AND NOT (td = 'BOOLEAN' AND json_extract_string(e, '$.data_year') = 'false')
                       AND NOT (td = 'VARCHAR' AND json_extract_string(e, '$.data_year') = '')
                  THEN TRY_CAST(json_extract_string(e, '$.data_year') AS INTEGER) END AS year,
             CASE WHEN json_exists(e, '$.actual') THEN TRY_CAST(json_extract_string(e, '$.actual') AS DOUBLE)
                  WHEN json_exists(e, '$."Drug/Narcotic Offenses"')
                       THEN TRY_CAST(json_extract_string(e, '$."Drug/Narcotic Offenses"') AS DOUBLE)
                  ELSE COALESCE(list_sum(list_transform(
                         list_filter(json_keys(e), lambda k: k NOT IN ('year', 'data_year')
                                     AND json_type(e, '$."' || k || '"') IN ('BIGINT', 'UBIGINT', 'DOUBLE')),
                         lambda k: CAST(json_extract_string(e, '$."' || k || '"') AS DOUBLE))), 0.0) END AS value
      FROM objects
    )
    SELECT CAST(m.payload_id AS BIGINT) AS payload_id, m.record_no, COALESCE(j.juris_name, m.state_abbr) AS state,
           m.state_abbr, CAST(m.year AS INTEGER) AS year, CAST(trunc(m.value) AS BIGINT) AS drug_arrests, 'API' AS source
    FROM measured m LEFT JOIN (SELECT DISTINCT abbr, juris_name FROM jurisdictions) j ON j.abbr = m.state_abbr
    WHERE m.year IS NOT NULL AND m.value IS NOT NULL AND m.year BETWEEN 2015 AND 2022
),
api AS (SELECT state, year, SUM(drug_arrests)::BIGINT AS drug_arrests FROM api_rows GROUP BY state, year),
keys AS (
    SELECT state, year FROM asr UNION SELECT state, year FROM t69 UNION SELECT state, year FROM api
),
wide AS (
    SELECT k.state, k.year, a.drug_arrests AS asr, t.drug_arrests AS table69, p.drug_arrests AS api
    FROM keys k
    LEFT JOIN asr a ON a.state = k.state AND a.year = k.year
    LEFT JOIN t69 t ON t.state = k.state AND t.year = k.year
    LEFT JOIN api p ON p.state = k.state AND p.year = k.year
)
SELECT state, CAST(year AS INTEGER) AS year, asr, table69, api,
       CASE WHEN (asr IS NOT NULL)::INT + (table69 IS NOT NULL)::INT + (api IS NOT NULL)::INT >= 2
            THEN (GREATEST(asr, table69, api) - LEAST(asr, table69, api))::BIGINT END AS spread,
       CAST((asr IS NOT NULL)::INT + (table69 IS NOT NULL)::INT + (api IS NOT NULL)::INT AS INTEGER) AS sources
FROM wide
