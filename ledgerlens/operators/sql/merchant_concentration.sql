WITH per AS (SELECT id, SUM(cost) AS t FROM {shaped} WHERE NOT is_payment AND cost > 0 GROUP BY id),
r AS (SELECT t, SUM(t) OVER (ORDER BY t DESC, id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run,
             row_number() OVER (ORDER BY t DESC, id) AS rn FROM per),
tot AS (SELECT SUM(t) AS total, COUNT(*) AS n FROM per)
SELECT n AS merchants,
       CASE WHEN COALESCE(total, 0) > 0 THEN 100.0 * CAST((SELECT SUM(t) FROM r WHERE rn <= 10) AS DOUBLE) / CAST(total AS DOUBLE) ELSE 0.0 END AS top10_share,
       CASE WHEN COALESCE(total, 0) > 0 THEN LEAST(n, 1 + (SELECT COUNT(*) FROM r WHERE CAST(run AS DOUBLE) / CAST(total AS DOUBLE) < 0.8)) ELSE 0 END AS pareto_n
FROM tot
