WITH l AS (UNPIVOT (SELECT passenger_id AS pid, CAST(age AS DOUBLE) AS age, CAST(fare AS DOUBLE) AS fare, CAST(sibsp AS DOUBLE) AS sibsp,
  CAST(parch AS DOUBLE) AS parch, CAST(pclass AS DOUBLE) AS pclass, CAST(passenger_id AS DOUBLE) AS passenger_id FROM passengers_train)
  ON age, fare, sibsp, parch, pclass, passenger_id INTO NAME "column" VALUE value),
s AS (SELECT "column", avg(value) AS m, CASE WHEN coalesce(stddev_samp(value), 0) = 0 THEN 1 ELSE stddev_samp(value) END AS sd FROM l GROUP BY ALL)
SELECT l."column", pid AS passenger_id, value, abs(value - m) / sd AS z FROM l JOIN s USING ("column") WHERE abs(value - m) / sd > 3
