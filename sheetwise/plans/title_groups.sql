WITH b AS (SELECT 'train' AS split, passenger_id, name, ticket FROM passengers_train UNION ALL SELECT 'test', passenger_id, name, ticket FROM passengers_test),
t AS (SELECT *, regexp_extract(name, ' ([A-Za-z]+)\.', 1) AS title FROM b)
SELECT split, passenger_id, title,
  CASE WHEN title IN ('Mr') THEN 'Mr' WHEN title IN ('Master') THEN 'Master' WHEN title IN ('Miss','Ms','Mlle') THEN 'Miss'
       WHEN title IN ('Mrs','Mme') THEN 'Mrs' WHEN title IN ('Lady','Sir','Countess','Don','Dona','Jonkheer') THEN 'Noble'
       WHEN title IN ('Dr','Rev') THEN 'Professional' WHEN title IN ('Col','Major','Capt') THEN 'Military' ELSE 'Other' END AS title_group,
  coalesce(nullif(regexp_extract(ticket, '([A-Za-z]+)', 1), ''), 'None') AS ticket_prefix FROM t
