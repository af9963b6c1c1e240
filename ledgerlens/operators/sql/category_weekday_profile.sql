WITH pos AS (SELECT * FROM {shaped} WHERE NOT is_payment AND cost > 0),
days AS (SELECT * FROM (VALUES ('Monday'),('Tuesday'),('Wednesday'),('Thursday'),('Friday'),('Saturday'),('Sunday')) v(day)),
cats AS (SELECT category, CAST(SUM(cost) AS DOUBLE) AS g FROM pos GROUP BY category)
SELECT c.category, d.day, COUNT(p.cost) AS tx, CAST(COALESCE(SUM(p.cost), 0) AS DECIMAL(18,2)) AS total,
       COALESCE(CAST(SUM(p.cost) AS DOUBLE) / COUNT(p.cost), 0.0) AS avg_ticket,
       COALESCE(CAST(SUM(p.cost) AS DOUBLE), 0.0) / c.g AS share
FROM cats c CROSS JOIN days d LEFT JOIN pos p ON p.category = c.category AND p.day_of_week = d.day
GROUP BY c.category, d.day, c.g
