WITH v AS (SELECT age, survived FROM passengers_train WHERE age IS NOT NULL),
r AS (SELECT min(age) AS mn, max(age) AS mx, (max(age) - min(age)) / 5 AS w FROM v),
b AS (SELECT CASE WHEN age <= mn + 1 * w THEN 0 WHEN age <= mn + 2 * w THEN 1 WHEN age <= mn + 3 * w THEN 2 WHEN age <= mn + 4 * w THEN 3 ELSE 4 END AS bin, survived FROM v, r),
g AS (SELECT bin, count(*) AS rows, sum(survived)::BIGINT AS survivors FROM b GROUP BY bin)
SELECT i.bin::INTEGER AS bin, mn + i.bin * w AS lo, mn + (i.bin + 1) * w AS hi, coalesce(rows, 0) AS rows, coalesce(survivors, 0) AS survivors,
  survivors / rows AS rate FROM r, range(5) i(bin) LEFT JOIN g ON g.bin = i.bin
