WITH months AS (SELECT year_month FROM (SELECT DISTINCT year_month FROM {shaped}) ORDER BY year_month DESC LIMIT 12),
pos AS (SELECT * FROM {shaped} WHERE NOT is_payment AND cost > 0),
top AS (SELECT category FROM pos GROUP BY category ORDER BY SUM(cost) DESC, category LIMIT 1),
per AS (SELECT year_month, SUM(cost) AS c FROM pos WHERE category = (SELECT category FROM top) GROUP BY year_month)
SELECT year_month, CAST(COALESCE(c, 0) AS DECIMAL(18,2)) AS cost FROM months LEFT JOIN per USING (year_month)
