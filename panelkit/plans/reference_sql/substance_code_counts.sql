-- Rows per non-null substance class code, ranked by frequency then by the smaller code.
SELECT alcdrug, "rows", CAST(ROW_NUMBER() OVER (ORDER BY "rows" DESC, alcdrug) AS INTEGER) AS rank
FROM (SELECT CAST(alcdrug AS INTEGER) AS alcdrug, COUNT(*)::BIGINT AS "rows"
      FROM admissions WHERE alcdrug IS NOT NULL GROUP BY 1)
