WITH v AS (SELECT pclass, age FROM passengers_train WHERE age IS NOT NULL),
q AS (SELECT pclass, quantile_cont(age, 0.25) AS q1, quantile_cont(age, 0.5) AS median, quantile_cont(age, 0.75) AS q3 FROM v GROUP BY pclass),
w AS (SELECT q.pclass, q1, median, q3, min(age) FILTER (WHERE age >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
      max(age) FILTER (WHERE age <= q3 + 1.5 * (q3 - q1)) AS upper_whisker FROM v JOIN q USING (pclass) GROUP BY ALL)
SELECT w.pclass, q1, median, q3, lower_whisker, upper_whisker,
  (SELECT count(*) FROM v WHERE v.pclass = w.pclass AND (age < lower_whisker OR age > upper_whisker)) AS outliers FROM w
