WITH everyone AS (SELECT 'train' AS split, passenger_id, pclass, name, sex, age, sibsp, parch, ticket, fare, cabin, embarked FROM passengers_train
  UNION ALL SELECT 'test', passenger_id, pclass, name, sex, age, sibsp, parch, ticket, fare, cabin, embarked FROM passengers_test),
fit AS (SELECT quantile_cont(age, 0.5) AS am, quantile_cont(fare, 0.5) AS fm,
  (SELECT embarked FROM passengers_train WHERE embarked IS NOT NULL GROUP BY embarked ORDER BY count(*) DESC, embarked LIMIT 1) AS pm
  FROM passengers_train)
SELECT split, passenger_id, coalesce(age, am) AS age, coalesce(fare, fm) AS fare, coalesce(embarked, pm) AS embarked FROM everyone, fit
