WITH m AS (SELECT year_month, CAST(SUM(cost) AS DOUBLE) AS y FROM {shaped} WHERE NOT is_payment GROUP BY year_month),
x AS (SELECT year_month, y, CAST(row_number() OVER (ORDER BY year_month) - 1 AS DOUBLE) AS x,
             AVG(y) OVER (ORDER BY year_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS ma FROM m),
s AS (SELECT COUNT(*) AS n, regr_slope(y, x) AS slope, regr_intercept(y, x) AS icpt, AVG(y) AS mean,
             arg_max(ma, x) AS last_ma, arg_max(y, x) AS last_y FROM x)
SELECT CAST(n AS INTEGER) AS months,
       CASE WHEN n < 2 THEN 'stable'
            WHEN (CASE WHEN mean = 0 THEN 0 ELSE slope / abs(mean) END) > 0.05 THEN 'up'
            WHEN (CASE WHEN mean = 0 THEN 0 ELSE slope / abs(mean) END) < -0.05 THEN 'down' ELSE 'stable' END AS direction,
       CASE WHEN n >= 2 THEN slope ELSE 0.0 END AS slope_per_month,
       CASE WHEN n >= 2 THEN last_ma WHEN n = 1 THEN last_y ELSE 0.0 END AS current_avg,
       CASE WHEN n >= 2 THEN GREATEST(0.0, slope * n + icpt) WHEN n = 1 THEN last_y ELSE 0.0 END AS projected_next
FROM s
