WITH m AS (SELECT id, year_month, SUM(cost) AS s, MAX(category_label) AS label
           FROM {shaped} WHERE NOT is_payment AND cost > 0 GROUP BY id, year_month),
per AS (SELECT id, COUNT(*) AS months_count, AVG(CAST(s AS DOUBLE)) AS avg_monthly_cost,
               STDDEV_POP(CAST(s AS DOUBLE)) AS sd, MAX(year_month) AS last_month,
               arg_max(s, year_month) AS last_amount, arg_max(label, year_month) AS category_label
        FROM m GROUP BY id)
SELECT id, category_label, CAST(months_count AS INTEGER) AS months_count, avg_monthly_cost,
       CAST(last_amount AS DECIMAL(18,2)) AS last_amount, last_month,
       CASE WHEN CAST(last_amount AS DOUBLE) > avg_monthly_cost * 1.1 THEN 'Increased'
            WHEN CAST(last_amount AS DOUBLE) < avg_monthly_cost * 0.9 THEN 'Decreased' ELSE 'Stable' END AS status
FROM per WHERE months_count >= 3 AND avg_monthly_cost > 0 AND sd / avg_monthly_cost <= 0.35
