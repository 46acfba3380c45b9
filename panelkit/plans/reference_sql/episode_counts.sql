-- Distinct kept episodes per state and year, and those with a drug substance class (null when none).
WITH episodes AS (
  SELECT DISTINCT episode_id, admyr, stfips, alcdrug FROM admissions
  WHERE admyr BETWEEN 2015 AND 2022 AND alcdrug IN (1, 2, 3)
)
SELECT j.juris_name AS state, CAST(e.admyr AS INTEGER) AS year,
       COUNT(*)::BIGINT AS treatment_admissions,
       NULLIF(COUNT(*) FILTER (WHERE e.alcdrug IN (2, 3)), 0)::BIGINT AS drug_treatment_admissions
FROM episodes e JOIN jurisdictions j ON CAST(e.stfips AS INTEGER) = j.fips AND j.kind = 'state'
GROUP BY 1, 2
