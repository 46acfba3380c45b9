-- Distinct episodes per admission year and arrival lag in calendar years.
SELECT CAST(admyr AS INTEGER) AS admyr, CAST(year(received_at) - admyr AS INTEGER) AS lag_years,
       COUNT(DISTINCT episode_id)::BIGINT AS episodes
FROM admissions
WHERE admyr BETWEEN 2013 AND 2023
GROUP BY 1, 2
