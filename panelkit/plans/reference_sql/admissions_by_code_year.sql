-- Stored admission rows per raw jurisdiction code and admission year, repeats included.
SELECT CAST(stfips AS INTEGER) AS stfips, CAST(admyr AS INTEGER) AS admyr, COUNT(*)::BIGINT AS "rows"
FROM admissions
GROUP BY 1, 2
