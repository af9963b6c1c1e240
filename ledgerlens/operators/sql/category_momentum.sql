WITH m AS (SELECT category, category_label, year_month, SUM(cost) AS v FROM {shaped}
           WHERE NOT is_payment AND cost > 0 GROUP BY category, category_label, year_month),
r AS (SELECT *, COUNT(*) OVER (PARTITION BY category, category_label) AS n,
             row_number() OVER (PARTITION BY category, category_label ORDER BY year_month DESC) AS rn FROM m),
t AS (SELECT *, CAST(3 - rn AS DOUBLE) AS x,
             v - lag(v) OVER (PARTITION BY category, category_label ORDER BY year_month) AS step
      FROM r WHERE rn <= 3 AND n >= 3),
s AS (SELECT category, category_label, MAX(n) AS n, regr_slope(CAST(v AS DOUBLE), x) AS slope, AVG(CAST(v AS DOUBLE)) AS mean,
             MIN(step) AS mins, MAX(step) AS maxs, arg_min(v, x) AS first, arg_max(v, x) AS last
      FROM t GROUP BY category, category_label)
SELECT category, category_label, CAST(n AS INTEGER) AS months_available,
       CASE WHEN mins > 0 THEN 'rising' WHEN maxs < 0 THEN 'falling'
            WHEN (CASE WHEN mean = 0 THEN 0 ELSE slope / abs(mean) END) > 0.05 THEN 'rising'
            WHEN (CASE WHEN mean = 0 THEN 0 ELSE slope / abs(mean) END) < -0.05 THEN 'falling' ELSE 'stable' END AS direction,
       CAST(CASE WHEN mins > 0 OR maxs < 0 THEN 3 ELSE 0 END AS INTEGER) AS streak,
       COALESCE(slope, 0.0) AS slope_per_month, CAST(last AS DECIMAL(18,2)) AS last_month_value,
       CASE WHEN first = 0 THEN 0.0 ELSE 100.0 * (CAST(last AS DOUBLE) - CAST(first AS DOUBLE)) / CAST(first AS DOUBLE) END AS pct_change_over_window
FROM s
