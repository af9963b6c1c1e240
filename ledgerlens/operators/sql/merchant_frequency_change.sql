WITH pos AS (SELECT * FROM {shaped} WHERE NOT is_payment AND cost > 0),
months AS (SELECT year_month, row_number() OVER (ORDER BY year_month DESC) AS r FROM (SELECT DISTINCT year_month FROM pos)),
nb AS (SELECT COUNT(*) FILTER (WHERE r > 2 AND r <= 8) AS nb, COUNT(*) AS nm FROM months),
per AS (SELECT id, COUNT(*) FILTER (WHERE r <= 2) AS rc, COUNT(*) FILTER (WHERE r > 2 AND r <= 8) AS bc,
               MAX(category_label) AS category_label
        FROM pos JOIN months USING (year_month) WHERE r <= 8 GROUP BY id),
rates AS (SELECT id, category_label, rc / 2.0 AS recent_monthly_rate, CAST(bc AS DOUBLE) / nb AS baseline_monthly_rate
          FROM per, nb WHERE bc >= 3 AND nm >= 3)
SELECT id, category_label, recent_monthly_rate, baseline_monthly_rate,
       100.0 * (recent_monthly_rate - baseline_monthly_rate) / baseline_monthly_rate AS change_pct,
       CASE WHEN recent_monthly_rate > baseline_monthly_rate THEN 'increased' ELSE 'decreased' END AS direction
FROM rates WHERE abs(100.0 * (recent_monthly_rate - baseline_monthly_rate) / baseline_monthly_rate) >= 50
