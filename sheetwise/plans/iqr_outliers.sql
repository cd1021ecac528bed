WITH q AS (SELECT quantile_cont(fare, 0.25) AS q1, quantile_cont(fare, 0.75) AS q3, max(fare) AS mx FROM passengers_train)
SELECT passenger_id, fare, CASE WHEN fare > 0.9 * mx THEN 'high' ELSE 'medium' END AS level FROM passengers_train, q
WHERE fare < q1 - 1.5 * (q3 - q1) OR fare > q3 + 1.5 * (q3 - q1)
