-- Report sheet rows classified, with the latest section label carried down each sheet.
WITH r AS (SELECT DISTINCT file_name, row_no, year, cells FROM report_rows),
staged AS (
  SELECT file_name, row_no, year, cells,
         regexp_replace(cells[1], '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS trimmed,
         NULLIF(upper(regexp_replace(regexp_replace(cells[1], '[0-9,]', '', 'g'), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')), '') AS cleaned,
         cells[2] AS kind, regexp_replace(cells[23], '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS count_text
  FROM r
),
labelled AS (
  SELECT *,
         CASE WHEN trimmed IS NOT NULL AND trimmed <> ''
                   AND trimmed NOT IN ('State', 'Table 69', 'Arrests', 'by State, ' || CAST(year AS VARCHAR))
                   AND cleaned IS NOT NULL AND NOT starts_with(cleaned, 'NOTE') AND NOT starts_with(cleaned, 'DOES')
              THEN cleaned END AS label,
         COALESCE(contains(kind, 'Total all ages'), false) AS is_total
  FROM staged
)
SELECT file_name, CAST(row_no AS INTEGER) AS row_no, CAST(year AS INTEGER) AS year,
       last_value(label IGNORE NULLS) OVER (PARTITION BY file_name ORDER BY row_no
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS section,
       label IS NOT NULL AS is_label, is_total,
       CASE WHEN is_total THEN
         COALESCE(CASE WHEN regexp_full_match(count_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                       THEN CAST(trunc(CAST(count_text AS DOUBLE)) AS BIGINT) END, 0)
       END AS value
FROM labelled
