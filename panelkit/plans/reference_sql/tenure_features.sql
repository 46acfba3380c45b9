-- Signed governor-party streak (seeded first run, later runs start at 2) and prior presidential vote share.
WITH norm_gov AS (
  SELECT DISTINCT array_to_string(list_transform(string_split(lower(regexp_replace(state, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')), ' '),
                                                 lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS state,
         CAST(year AS INTEGER) AS year, CAST(republican_gov AS INTEGER) AS flag
  FROM governors
),
seeded AS (
  SELECT g.*, COALESCE(j.streak_seed, 0) AS seed,
         ROW_NUMBER() OVER (PARTITION BY g.state ORDER BY g.year) AS rn,
         LAG(g.flag) OVER (PARTITION BY g.state ORDER BY g.year) AS prev
  FROM norm_gov g LEFT JOIN (SELECT DISTINCT juris_name, streak_seed FROM jurisdictions WHERE kind = 'state') j
       ON j.juris_name = g.state
),
runs AS (
  SELECT *, SUM(CASE WHEN rn = 1 THEN 0 WHEN flag IS NULL OR prev IS NULL OR flag <> prev THEN 1 ELSE 0 END)
              OVER (PARTITION BY state ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM seeded
),
streak AS (
  SELECT state, year,
         CAST(CASE flag WHEN 1 THEN 1 WHEN 0 THEN -1 END
              * (ROW_NUMBER() OVER (PARTITION BY state, run ORDER BY year)
                 + CASE WHEN run = 0 THEN greatest(CASE flag WHEN 1 THEN 1 WHEN 0 THEN -1 END * seed, 0) ELSE 1 END)
              AS BIGINT) AS gov_streak
  FROM runs
),
votes AS (
  SELECT array_to_string(list_transform(string_split(lower(regexp_replace(state, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')), ' '),
                                        lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS state,
         CAST(year AS INTEGER) AS year, CAST(vote_rep AS DOUBLE) AS vote_rep
  FROM (SELECT DISTINCT state, year, vote_rep FROM elections)
),
spine AS (
  SELECT j.juris_name AS state, CAST(y.year AS INTEGER) AS year
  FROM jurisdictions j CROSS JOIN range(2015, 2023) y(year) WHERE j.kind = 'state'
)
SELECT s.state, s.year, t.gov_streak,
       COALESCE((SELECT arg_max(v.vote_rep, v.year) FROM votes v WHERE v.state = s.state AND v.year < s.year),
                (SELECT arg_min(v.vote_rep, v.year) FROM votes v WHERE v.state = s.state)) AS pres_vote_rep
FROM spine s LEFT JOIN streak t ON t.state = s.state AND t.year = s.year
