WITH pos AS (SELECT * FROM {shaped} WHERE NOT is_payment AND cost > 0 AND date_buy IS NOT NULL),
days AS (SELECT * FROM (VALUES ('Monday',1),('Tuesday',2),('Wednesday',3),('Thursday',4),('Friday',5),
                               ('Saturday',6),('Sunday',7)) v(day, day_pos)),
per AS (SELECT day_of_week AS day, COUNT(*) AS tx, SUM(cost) AS t FROM pos GROUP BY day_of_week),
g AS (SELECT SUM(cost) AS g FROM pos)
SELECT day, CAST(day_pos AS INTEGER) AS day_pos, COALESCE(tx, 0) AS tx,
       CAST(COALESCE(t, 0) AS DECIMAL(18,2)) AS total,
       CASE WHEN COALESCE(tx, 0) = 0 THEN 0.0 ELSE CAST(t AS DOUBLE) / tx END AS avg_ticket,
       CASE WHEN COALESCE(g.g, 0) = 0 THEN 0.0 ELSE 100.0 * CAST(COALESCE(t, 0) AS DOUBLE) / CAST(g.g AS DOUBLE) END AS share_pct
FROM days LEFT JOIN per USING (day), g
