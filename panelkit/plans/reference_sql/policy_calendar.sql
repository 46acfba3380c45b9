-- Every state and study year with the legalisation flag and the governor's party flag.
WITH gov AS (
  SELECT DISTINCT array_to_string(list_transform(string_split(lower(regexp_replace(state, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')), ' '),
                                                 lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS state,
         year, republican_gov
  FROM governors
)
SELECT j.juris_name AS state, CAST(y.year AS INTEGER) AS year,
       CAST(CASE WHEN j.legal_from IS NOT NULL AND y.year >= j.legal_from THEN 1 ELSE 0 END AS INTEGER) AS marijuana_legal,
       CAST(g.republican_gov AS INTEGER) AS republican_gov
FROM jurisdictions j CROSS JOIN range(2015, 2023) y(year)
LEFT JOIN gov g ON g.state = j.juris_name AND g.year = y.year
WHERE j.kind = 'state'
