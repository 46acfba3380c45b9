-- Survey rows bound to columns by header name; counts, income and shares per state and year.
WITH p AS (
  SELECT year, from_json(body, '[["VARCHAR"]]') AS a FROM survey_payloads WHERE year BETWEEN 2015 AND 2022
),
r AS (SELECT year, a[1] AS h, unnest(a[2:]) AS v FROM p WHERE len(a) >= 1),
cells AS (
  SELECT year,
         v[list_position(h, 'NAME')] AS state,
         list_transform(['B01003_001E', 'B17001_002E', 'B17001_001E', 'B19013_001E', 'B03002_003E', 'B03002_004E',
                         'B03002_012E', 'B23025_005E', 'B23025_002E'],
                        lambda c: CASE WHEN list_position(h, c) IS NULL THEN NULL
                                       ELSE regexp_replace(v[list_position(h, c)], '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END) AS t
  FROM r WHERE v IS NOT NULL
),
n AS (
  SELECT year, state,
         list_transform(t, lambda x: CASE WHEN regexp_full_match(x, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                                          THEN CAST(x AS DOUBLE) END) AS x
  FROM cells
)
SELECT state, CAST(year AS INTEGER) AS year,
       CAST(trunc(x[1]) AS BIGINT) AS population,
       CAST(trunc(x[5]) AS BIGINT) AS pop_white_nonhisp,
       CAST(trunc(x[6]) AS BIGINT) AS pop_black_nonhisp,
       CAST(trunc(x[7]) AS BIGINT) AS pop_hispanic,
       x[4] AS median_income,
       CASE WHEN x[3] <> 0 THEN x[2] / x[3] END AS poverty_rate,
       CASE WHEN x[9] <> 0 THEN x[8] / x[9] END AS unemployment_rate,
       CASE WHEN x[1] <> 0 THEN x[5] / x[1] END AS pct_white,
       CASE WHEN x[1] <> 0 THEN x[6] / x[1] END AS pct_black,
       CASE WHEN x[1] <> 0 THEN x[7] / x[1] END AS pct_hispanic
FROM n
