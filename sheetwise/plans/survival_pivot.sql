SELECT pclass, avg(survived) FILTER (WHERE sex = 'female') AS female, avg(survived) FILTER (WHERE sex = 'male') AS male
FROM passengers_train GROUP BY pclass
