WITH l AS (UNPIVOT (SELECT CAST(pclass AS VARCHAR) AS pclass, sex, embarked, CAST(sibsp AS VARCHAR) AS sibsp, CAST(parch AS VARCHAR) AS parch,
  CAST(survived AS VARCHAR) AS survived FROM passengers_train) ON pclass, sex, embarked, sibsp, parch, survived INTO NAME "column" VALUE value),
c AS (SELECT "column", value, count(*) AS count FROM l WHERE value IS NOT NULL GROUP BY ALL)
SELECT "column", value, count, count / sum(count) OVER (PARTITION BY "column") AS share FROM c
