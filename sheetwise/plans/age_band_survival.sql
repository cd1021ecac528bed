WITH v AS (SELECT age, survived FROM passengers_train WHERE age IS NOT NULL),
bands(band_set, band, lo, hi, incl) AS (VALUES
  ('coarse', '(0,12]', 0.0, 12.0, false), ('coarse', '(12,18]', 12.0, 18.0, false), ('coarse', '(18,30]', 18.0, 30.0, false),
  ('coarse', '(30,50]', 30.0, 50.0, false), ('coarse', '(50,80]', 50.0, 80.0, false),
  ('fine', '[0,5]', 0.0, 5.0, true), ('fine', '(5,12]', 5.0, 12.0, false), ('fine', '(12,18]', 12.0, 18.0, false),
  ('fine', '(18,25]', 18.0, 25.0, false), ('fine', '(25,35]', 25.0, 35.0, false), ('fine', '(35,50]', 35.0, 50.0, false),
  ('fine', '(50,65]', 50.0, 65.0, false), ('fine', '(65,100]', 65.0, 100.0, false))
SELECT band_set, band, lo::DOUBLE AS lo, hi::DOUBLE AS hi, count(v.age) AS rows, coalesce(sum(v.survived), 0)::BIGINT AS survivors,
  sum(v.survived) / nullif(count(v.age), 0) AS rate, round(avg(v.age), 3) AS mean_age
FROM bands LEFT JOIN v ON (v.age > lo OR (incl AND v.age >= lo)) AND v.age <= hi GROUP BY ALL
