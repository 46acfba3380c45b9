-- Sworn officers per state and year (distinct staff rows) and per 100,000 residents.
WITH st AS (
  SELECT DISTINCT staff_id, data_year, state_abbr, officer_ct FROM agency_staff WHERE data_year BETWEEN 2015 AND 2022
),
totals AS (
  SELECT j.juris_name AS state, CAST(st.data_year AS INTEGER) AS year, COALESCE(SUM(st.officer_ct), 0)::BIGINT AS total_officers
  FROM st JOIN jurisdictions j ON j.kind = 'state' AND j.abbr = upper(st.state_abbr)
  GROUP BY 1, 2
),
p AS (
  SELECT year, from_json(body, '[["VARCHAR"]]') AS a FROM survey_payloads WHERE year BETWEEN 2015 AND 2022
),
r AS (SELECT year, a[1] AS h, unnest(a[2:]) AS v FROM p WHERE len(a) >= 1),
pop AS (
  SELECT array_to_string(list_transform(string_split(lower(regexp_replace(v[list_position(h, 'NAME')], '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')), ' '),
                                        lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS state,
         CAST(year AS INTEGER) AS year,
         MAX(CAST(trunc(CASE WHEN regexp_full_match(regexp_replace(v[list_position(h, 'B01003_001E')], '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'),
                                                    '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                             THEN CAST(regexp_replace(v[list_position(h, 'B01003_001E')], '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DOUBLE) END) AS BIGINT)) AS population
  FROM r WHERE v IS NOT NULL GROUP BY 1, 2
)
SELECT t.state, t.year, t.total_officers,
       CASE WHEN p.population <> 0 THEN CAST(t.total_officers AS DOUBLE) / p.population * 100000 END AS police_per_100k
FROM totals t LEFT JOIN pop p ON p.state = t.state AND p.year = t.year
