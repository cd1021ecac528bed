WITH v AS (SELECT age, count(*) AS c, sum(survived) AS s FROM passengers_train WHERE age IS NOT NULL GROUP BY age)
SELECT age, sum(c) OVER w AS cum_rows, sum(s) OVER w AS cum_survivors, sum(s) OVER w / sum(c) OVER w AS cum_rate
FROM v WINDOW w AS (ORDER BY age ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
