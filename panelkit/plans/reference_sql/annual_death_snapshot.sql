-- December twelve-month-ending overdose death counts per state and study year.
WITH r AS (
  SELECT unnest(from_json(body, '[{"state":"VARCHAR","state_name":"VARCHAR","year":"VARCHAR","month":"VARCHAR","period":"VARCHAR","indicator":"VARCHAR","data_value":"VARCHAR","percent_complete":"VARCHAR","footnote_symbol":"VARCHAR"}]'), recursive := true)
  FROM mortality_payloads
),
k AS (
  SELECT *, CASE WHEN regexp_full_match(trim(year), '[+-]?[0-9]+') THEN CAST(trim(year) AS INTEGER) END AS y,
         regexp_replace(data_value, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS dv
  FROM r
  WHERE indicator = 'Number of Drug Overdose Deaths' AND period = '12 month-ending' AND month = 'December'
)
SELECT state_name AS state, state AS state_abbr, y AS year,
       CASE WHEN regexp_full_match(dv, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(dv AS DOUBLE) END AS overdose_deaths,
       percent_complete, footnote_symbol
FROM k
WHERE y BETWEEN 2015 AND 2022 AND (state IS NULL OR state NOT IN ('US', 'YC', 'PR', 'VI', 'GU', 'AS', 'MP'))
