-- Stored admission rows per reason they cannot be placed and per offending code.
WITH flagged AS (
  SELECT a.stfips, a.admyr, a.alcdrug,
         j.fips IS NULL AS bad_state,
         (a.admyr IS NULL OR a.admyr NOT BETWEEN 2013 AND 2023) AS bad_year,
         (a.alcdrug IS NULL OR a.alcdrug NOT IN (0, 1, 2, 3)) AS bad_substance
  FROM admissions a LEFT JOIN (SELECT DISTINCT fips FROM jurisdictions) j ON CAST(a.stfips AS INTEGER) = j.fips
)
SELECT 'state' AS reason, CAST(stfips AS INTEGER) AS code, COUNT(*)::BIGINT AS "rows" FROM flagged WHERE bad_state GROUP BY 2
UNION ALL
SELECT 'year', CAST(admyr AS INTEGER), COUNT(*)::BIGINT FROM flagged WHERE bad_year GROUP BY 2
UNION ALL
SELECT 'substance', CAST(alcdrug AS INTEGER), COUNT(*)::BIGINT FROM flagged WHERE bad_substance GROUP BY 2
