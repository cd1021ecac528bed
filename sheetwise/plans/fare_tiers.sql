WITH everyone AS (SELECT 'train' AS split, passenger_id, pclass, name, sex, age, sibsp, parch, ticket, fare, cabin, embarked FROM passengers_train
  UNION ALL SELECT 'test', passenger_id, pclass, name, sex, age, sibsp, parch, ticket, fare, cabin, embarked FROM passengers_test),
fit AS (SELECT quantile_cont(age, 0.5) AS am, quantile_cont(fare, 0.5) AS fm,
  (SELECT embarked FROM passengers_train WHERE embarked IS NOT NULL GROUP BY embarked ORDER BY count(*) DESC, embarked LIMIT 1) AS pm
  FROM passengers_train),
q AS (SELECT quantile_cont(coalesce(fare, (SELECT fm FROM fit)), 0.25) AS q1, quantile_cont(coalesce(fare, (SELECT fm FROM fit)), 0.5) AS q2,
             quantile_cont(coalesce(fare, (SELECT fm FROM fit)), 0.75) AS q3 FROM passengers_train),
i AS (SELECT split, passenger_id, coalesce(fare, fm) AS fare FROM everyone, fit)
SELECT split, passenger_id, fare, CASE WHEN fare <= q1 THEN 'Economy' WHEN fare <= q2 THEN 'Standard' WHEN fare <= q3 THEN 'Premium' ELSE 'Luxury' END AS tier FROM i, q
