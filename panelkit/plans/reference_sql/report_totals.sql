-- Drug arrests per state and year: total rows under each state's section, summed over the year's sheets.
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
