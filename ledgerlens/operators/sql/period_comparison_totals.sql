WITH eff AS (SELECT * FROM {shaped} WHERE NOT is_payment),
pm AS (SELECT year_month, row_number() OVER (ORDER BY year_month) AS pos FROM (SELECT DISTINCT year_month FROM eff)),
cur AS (SELECT * FROM pm ORDER BY year_month DESC LIMIT 3),
b AS (SELECT MIN(pos) AS first, COUNT(*) AS n FROM cur),
prv AS (SELECT pm.* FROM pm, b WHERE pm.pos < b.first AND pm.pos >= b.first - b.n),
ct AS (SELECT CAST(COALESCE(SUM(cost), 0) AS DECIMAL(18,2)) AS t FROM eff WHERE year_month IN (SELECT year_month FROM cur)),
pt AS (SELECT CAST(COALESCE(SUM(cost), 0) AS DECIMAL(18,2)) AS t FROM eff WHERE year_month IN (SELECT year_month FROM prv))
SELECT (SELECT COUNT(*) FROM cur) > 0 AND (SELECT COUNT(*) FROM prv) > 0 AS has_data,
       (SELECT COALESCE(list(year_month ORDER BY year_month), []) FROM cur) AS current_months,
       (SELECT COALESCE(list(year_month ORDER BY year_month), []) FROM prv) AS previous_months,
       ct.t AS current_total, pt.t AS previous_total, CAST(ct.t - pt.t AS DECIMAL(18,2)) AS delta,
       CASE WHEN pt.t <> 0 THEN 100.0 * CAST(ct.t - pt.t AS DOUBLE) / CAST(pt.t AS DOUBLE) ELSE 0.0 END AS delta_pct
FROM ct, pt
