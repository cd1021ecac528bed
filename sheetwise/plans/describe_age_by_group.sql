SELECT survived, pclass, count(age) AS n, avg(age) AS mean, stddev_samp(age) AS std, min(age) AS min,
  quantile_cont(age, 0.25) AS q1, quantile_cont(age, 0.5) AS median, quantile_cont(age, 0.75) AS q3, max(age) AS max
FROM passengers_train WHERE age IS NOT NULL GROUP BY survived, pclass
