WITH b AS (SELECT 'train' AS split, passenger_id, ticket FROM passengers_train UNION ALL SELECT 'test', passenger_id, ticket FROM passengers_test)
SELECT split, passenger_id, count(*) OVER (PARTITION BY split, ticket) AS ticket_count,
  CASE WHEN count(*) OVER (PARTITION BY split, ticket) > 1 THEN 1 ELSE 0 END AS shared_ticket FROM b
