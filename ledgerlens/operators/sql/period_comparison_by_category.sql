WITH eff AS (SELECT * FROM {shaped} WHERE NOT is_payment),
pm AS (SELECT year_month, row_number() OVER (ORDER BY year_month) AS pos FROM (SELECT DISTINCT year_month FROM eff)),
cur AS (SELECT * FROM pm ORDER BY year_month DESC LIMIT 3),
b AS (SELECT MIN(pos) AS first, COUNT(*) AS n FROM cur),
prv AS (SELECT pm.* FROM pm, b WHERE pm.pos < b.first AND pm.pos >= b.first - b.n),
per AS (SELECT category_label,
               CAST(COALESCE(SUM(cost) FILTER (WHERE year_month IN (SELECT year_month FROM cur)), 0) AS DECIMAL(18,2)) AS current,
               CAST(COALESCE(SUM(cost) FILTER (WHERE year_month IN (SELECT year_month FROM prv)), 0) AS DECIMAL(18,2)) AS previous
        FROM eff WHERE year_month IN (SELECT year_month FROM cur UNION SELECT year_month FROM prv)
        GROUP BY category_label)
SELECT category_label, current, previous, CAST(current - previous AS DECIMAL(18,2)) AS delta,
       CASE WHEN previous <> 0 THEN 100.0 * CAST(current - previous AS DOUBLE) / CAST(previous AS DOUBLE)
            WHEN current > 0 THEN 100.0 ELSE 0.0 END AS delta_pct
FROM per WHERE (SELECT COUNT(*) FROM prv) > 0
