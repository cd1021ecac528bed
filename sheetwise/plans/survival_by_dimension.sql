WITH l AS (
  SELECT 'pclass' AS dimension, CAST(pclass AS VARCHAR) AS value, survived FROM passengers_train UNION ALL
  SELECT 'sex', sex, survived FROM passengers_train UNION ALL
  SELECT 'embarked', embarked, survived FROM passengers_train UNION ALL
  SELECT 'family_size', CAST(sibsp + parch + 1 AS VARCHAR), survived FROM passengers_train UNION ALL
  SELECT 'all', NULL, survived FROM passengers_train)
SELECT dimension, value, count(*) AS rows, sum(survived)::BIGINT AS survivors, sum(survived) / count(*) AS rate FROM l GROUP BY ALL
