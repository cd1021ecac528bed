SELECT split, passenger_id, sibsp + parch + 1 AS family_size, CASE WHEN sibsp + parch + 1 = 1 THEN 1 ELSE 0 END AS is_alone,
  CASE WHEN sibsp + parch + 1 = 1 THEN 'Alone' WHEN sibsp + parch + 1 <= 3 THEN 'Small' WHEN sibsp + parch + 1 <= 6 THEN 'Medium' ELSE 'Large' END AS family_class,
  fare / (sibsp + parch + 1) AS fare_per_person
FROM (SELECT 'train' AS split, passenger_id, sibsp, parch, fare FROM passengers_train
      UNION ALL SELECT 'test', passenger_id, sibsp, parch, fare FROM passengers_test)
