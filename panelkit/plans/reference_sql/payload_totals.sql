-- Yearly arrest counts from landed JSON payloads: list bodies and {"data": [...]} envelopes give their
-- object elements; the period is the first truthy of year, data_year; the value is actual, else the
-- drug offence count, else the sum of the numeric fields other than the period keys.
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
