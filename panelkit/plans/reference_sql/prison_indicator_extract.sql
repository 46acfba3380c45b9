-- Prison population and supplied rate per state and study year, names normalised before matching.
WITH h AS (
  SELECT DISTINCT array_to_string(list_transform(string_split(lower(regexp_replace(state_name, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')), ' '),
                                                 lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS state,
         year, total_prison_pop, total_prison_pop_rate
  FROM prison_history WHERE year BETWEEN 2015 AND 2022
)
SELECT h.state, CAST(h.year AS INTEGER) AS year, CAST(h.total_prison_pop AS DOUBLE) AS prison_population,
       CAST(h.total_prison_pop_rate AS DOUBLE) AS incarceration_rate
FROM h JOIN jurisdictions j ON j.kind = 'state' AND j.juris_name = h.state
