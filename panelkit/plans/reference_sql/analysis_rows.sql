-- Panel rows complete in the index, both rates, the poverty rate and population.
WITH asr AS (
    WITH decoded AS (
      SELECT file_name, year, line_no,
             list_aggregate(list_transform(range(0, least(octet_length(line), 436)),
                            lambda i: chr(('0x' || substr(hex(line), 2 * i + 1, 2))::INTEGER)), 'string_agg', '') AS t
      FROM agency_lines WHERE octet_length(line) >= 25 AND year BETWEEN 2015 AND 2022
    ),
    records AS (
      SELECT d.file_name, d.year, d.line_no, j.juris_name AS state, substr(d.t, 4, 7) AS agency,
             rtrim(substr(d.t, 23, 3), ' ') AS offence,
             (SELECT COALESCE(SUM(CASE WHEN regexp_full_match(trim(substr(d.t, 41 + 9 * k, 9)), '[+-]?[0-9]+')
                                       THEN CAST(trim(substr(d.t, 41 + 9 * k, 9)) AS BIGINT) ELSE 0 END), 0)
              FROM range(0, 44) r(k)) AS cnt
      FROM decoded d JOIN jurisdictions j ON j.kind = 'state' AND j.asr_code = substr(d.t, 2, 2)
      WHERE substr(d.t, 1, 1) = '3' AND rtrim(substr(d.t, 23, 3), ' ') IN ('18', '180', '185')
    ),
    last AS (
      SELECT file_name, year, state, agency, offence, arg_max(cnt, line_no) AS cnt
      FROM records GROUP BY ALL
    ),
    per_agency AS (
      SELECT file_name, year, state, agency,
             COALESCE(MAX(cnt) FILTER (WHERE offence = '18'),
                      COALESCE(MAX(cnt) FILTER (WHERE offence = '180'), 0) + COALESCE(MAX(cnt) FILTER (WHERE offence = '185'), 0)) AS n
      FROM last GROUP BY ALL
    )
    SELECT state, CAST(year AS INTEGER) AS year, SUM(n)::BIGINT AS drug_arrests, 'ASR' AS source
    FROM per_agency GROUP BY state, year
),
t69 AS (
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
),
adm AS (
    WITH episodes AS (
      SELECT DISTINCT episode_id, admyr, stfips, alcdrug FROM admissions
      WHERE admyr BETWEEN 2015 AND 2022 AND alcdrug IN (1, 2, 3)
    )
    SELECT j.juris_name AS state, CAST(e.admyr AS INTEGER) AS year,
           COUNT(*)::BIGINT AS treatment_admissions,
           NULLIF(COUNT(*) FILTER (WHERE e.alcdrug IN (2, 3)), 0)::BIGINT AS drug_treatment_admissions
    FROM episodes e JOIN jurisdictions j ON CAST(e.stfips AS INTEGER) = j.fips AND j.kind = 'state'
    GROUP BY 1, 2
),
demo AS (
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
),
pol AS (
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
),
deaths AS (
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
),
prisons AS (
    WITH h AS (
      SELECT DISTINCT array_to_string(list_transform(string_split(lower(regexp_replace(state_name, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')), ' '),
                                                     lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS state,
             year, total_prison_pop, total_prison_pop_rate
      FROM prison_history WHERE year BETWEEN 2015 AND 2022
    )
    SELECT h.state, CAST(h.year AS INTEGER) AS year, CAST(h.total_prison_pop AS DOUBLE) AS prison_population,
           CAST(h.total_prison_pop_rate AS DOUBLE) AS incarceration_rate
    FROM h JOIN jurisdictions j ON j.kind = 'state' AND j.juris_name = h.state
),
tenure AS (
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
),
control AS (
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
),
arrests AS (
    SELECT state, year, drug_arrests FROM asr WHERE year BETWEEN 2015 AND 2019
    UNION ALL
    SELECT state, year, drug_arrests FROM t69 WHERE year BETWEEN 2020 AND 2022
),
k_arrests AS (SELECT array_to_string(list_transform(string_split(lower(regexp_replace(state, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')), ' '), lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS state, CAST(year AS INTEGER) AS year, drug_arrests FROM arrests WHERE state IS NOT NULL AND year IS NOT NULL),
k_adm AS (SELECT array_to_string(list_transform(string_split(lower(regexp_replace(state, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')), ' '), lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS state, CAST(year AS INTEGER) AS year, drug_treatment_admissions FROM adm WHERE state IS NOT NULL AND year IS NOT NULL),
k_demo AS (SELECT array_to_string(list_transform(string_split(lower(regexp_replace(state, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')), ' '), lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS state, CAST(year AS INTEGER) AS year, population, poverty_rate, median_income, unemployment_rate, pct_white, pct_black, pct_hispanic FROM demo WHERE state IS NOT NULL AND year IS NOT NULL),
k_pol AS (SELECT array_to_string(list_transform(string_split(lower(regexp_replace(state, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')), ' '), lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS state, CAST(year AS INTEGER) AS year, marijuana_legal, republican_gov FROM pol WHERE state IS NOT NULL AND year IS NOT NULL),
k_deaths AS (SELECT array_to_string(list_transform(string_split(lower(regexp_replace(state, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')), ' '), lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS state, CAST(year AS INTEGER) AS year, overdose_deaths FROM deaths WHERE state IS NOT NULL AND year IS NOT NULL),
k_prisons AS (SELECT array_to_string(list_transform(string_split(lower(regexp_replace(state, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')), ' '), lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS state, CAST(year AS INTEGER) AS year, incarceration_rate FROM prisons WHERE state IS NOT NULL AND year IS NOT NULL),
k_tenure AS (SELECT array_to_string(list_transform(string_split(lower(regexp_replace(state, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')), ' '), lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS state, CAST(year AS INTEGER) AS year, gov_streak, pres_vote_rep FROM tenure WHERE state IS NOT NULL AND year IS NOT NULL),
k_control AS (SELECT array_to_string(list_transform(string_split(lower(regexp_replace(state, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')), ' '), lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS state, CAST(year AS INTEGER) AS year, senate_rep_pct, house_rep_pct, gov_leg_alignment, align_unified_dem, align_div_rep_gov, align_div_dem_gov FROM control WHERE state IS NOT NULL AND year IS NOT NULL),
facts AS (
    SELECT COALESCE(a.state, b.state) AS state, COALESCE(a.year, b.year) AS year, a.drug_arrests, b.drug_treatment_admissions
    FROM k_arrests a FULL JOIN k_adm b ON a.state = b.state AND a.year = b.year
),
joined AS (
    SELECT f.state, f.year, f.drug_arrests, f.drug_treatment_admissions, d.population, d.poverty_rate, d.median_income,
           d.unemployment_rate, d.pct_white, d.pct_black, d.pct_hispanic, p.marijuana_legal, p.republican_gov,
           x.overdose_deaths, pr.incarceration_rate, t.gov_streak, t.pres_vote_rep, c.senate_rep_pct, c.house_rep_pct,
           c.gov_leg_alignment, c.align_unified_dem, c.align_div_rep_gov, c.align_div_dem_gov
    FROM facts f
    LEFT JOIN k_demo d ON d.state = f.state AND d.year = f.year
    LEFT JOIN k_pol p ON p.state = f.state AND p.year = f.year
    LEFT JOIN k_deaths x ON x.state = f.state AND x.year = f.year
    LEFT JOIN k_prisons pr ON pr.state = f.state AND pr.year = f.year
    LEFT JOIN k_tenure t ON t.state = f.state AND t.year = f.year
    LEFT JOIN k_control c ON c.state = f.state AND c.year = f.year
),
rated AS (
    SELECT *,
           CASE WHEN population <> 0 THEN CAST(drug_arrests AS DOUBLE) / population * 100000 END AS arrest_rate,
           CASE WHEN population <> 0 THEN CAST(drug_treatment_admissions AS DOUBLE) / population * 100000 END AS treatment_rate,
           CASE WHEN population <> 0 THEN CAST(overdose_deaths AS DOUBLE) / population * 100000 END AS overdose_death_rate
    FROM joined
),
panel AS (
    SELECT *, CASE WHEN treatment_rate > 0 AND arrest_rate IS NOT NULL THEN arrest_rate / treatment_rate END AS criminalization_index
    FROM rated
),
analysis AS (
    SELECT * FROM panel
    WHERE criminalization_index IS NOT NULL AND arrest_rate IS NOT NULL AND treatment_rate IS NOT NULL
      AND poverty_rate IS NOT NULL AND population IS NOT NULL
)
SELECT state, year, population, arrest_rate, treatment_rate, criminalization_index FROM analysis
