-- Legislative control, Republican seat shares and governor-legislature alignment per seats row.
WITH s AS (
  SELECT DISTINCT *, array_to_string(list_transform(string_split(lower(regexp_replace(state, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')), ' '),
                                                    lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS k
  FROM seats
),
exempt AS (
  SELECT k, COALESCE(MAX(greatest(senate_dem, senate_rep, house_dem, house_rep)) <= 0, true) AS is_exempt
  FROM s GROUP BY k
),
gov AS (
  SELECT DISTINCT array_to_string(list_transform(string_split(lower(regexp_replace(state, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')), ' '),
                                                 lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS k,
         year, republican_gov AS g
  FROM governors
),
classed AS (
  SELECT s.state, s.year, s.senate_dem, s.senate_rep, s.house_dem, s.house_rep, gov.g,
         COALESCE(s.leg_control,
           CASE WHEN s.senate_dem IS NULL OR s.senate_rep IS NULL OR s.house_dem IS NULL OR s.house_rep IS NULL THEN 'unknown'
                WHEN COALESCE(e.is_exempt, false) THEN 'Nonpartisan'
                WHEN s.senate_rep > s.senate_dem AND s.house_rep > s.house_dem THEN 'Rep'
                WHEN s.senate_dem > s.senate_rep AND s.house_dem > s.house_rep THEN 'Dem'
                ELSE 'Split' END) AS leg_control
  FROM s LEFT JOIN exempt e ON e.k = s.k LEFT JOIN gov ON gov.k = s.k AND gov.year = s.year
  WHERE s.year BETWEEN 2015 AND 2022
),
flags AS (
  SELECT *, CASE WHEN starts_with(leg_control, 'Rep') THEN 1.0 ELSE 0.0 END AS unified_rep,
            CASE WHEN starts_with(leg_control, 'Dem') THEN 1.0 ELSE 0.0 END AS unified_dem
  FROM classed
),
aligned AS (
  SELECT *, CASE WHEN g IS NULL THEN 'unknown'
                 WHEN g = 1 AND unified_rep = 1.0 THEN 'unified_rep'
                 WHEN g = 0 AND unified_dem = 1.0 THEN 'unified_dem'
                 WHEN g = 1 THEN 'div_rep_gov'
                 WHEN g = 0 THEN 'div_dem_gov'
                 ELSE 'mixed' END AS gov_leg_alignment
  FROM flags
)
SELECT state, CAST(year AS INTEGER) AS year, leg_control,
       CASE WHEN senate_rep + senate_dem > 0 THEN CAST(senate_rep AS DOUBLE) / (senate_rep + senate_dem) END AS senate_rep_pct,
       CASE WHEN house_rep + house_dem > 0 THEN CAST(house_rep AS DOUBLE) / (house_rep + house_dem) END AS house_rep_pct,
       unified_rep, unified_dem, gov_leg_alignment,
       CASE WHEN gov_leg_alignment = 'unified_dem' THEN 1.0 ELSE 0.0 END AS align_unified_dem,
       CASE WHEN gov_leg_alignment = 'div_rep_gov' THEN 1.0 ELSE 0.0 END AS align_div_rep_gov,
       CASE WHEN gov_leg_alignment = 'div_dem_gov' THEN 1.0 ELSE 0.0 END AS align_div_dem_gov
FROM aligned
