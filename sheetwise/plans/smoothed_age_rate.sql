WITH v AS (SELECT DISTINCT age FROM passengers_train WHERE age IS NOT NULL),
s AS (SELECT v.age, count(*) AS rows, sum(p.survived)::BIGINT AS survivors FROM v JOIN passengers_train p
      ON p.age BETWEEN v.age - 2 AND v.age + 2 GROUP BY v.age)
SELECT age, rows, survivors, survivors / rows AS rate FROM s WHERE rows >= 5
