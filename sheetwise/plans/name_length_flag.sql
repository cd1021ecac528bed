WITH q AS (SELECT quantile_cont(length(name), 0.75) AS q3 FROM passengers_train)
SELECT split, passenger_id, length(name) AS name_length, CASE WHEN length(name) > q3 THEN 1 ELSE 0 END AS long_name
FROM (SELECT 'train' AS split, passenger_id, name FROM passengers_train UNION ALL SELECT 'test', passenger_id, name FROM passengers_test), q
