WITH months AS (SELECT year_month FROM (SELECT DISTINCT year_month FROM {shaped}) ORDER BY year_month DESC LIMIT 12),
pos AS (SELECT * FROM {shaped} WHERE NOT is_payment AND cost > 0 AND year_month IN (SELECT year_month FROM months)),
cats AS (SELECT category, category_label FROM pos GROUP BY category, category_label ORDER BY SUM(cost) DESC, category LIMIT 12),
cells AS (SELECT category, year_month, SUM(cost) AS c FROM pos GROUP BY category, year_month)
SELECT c.category_label, m.year_month, CAST(COALESCE(cells.c, 0) AS DECIMAL(18,2)) AS cost
FROM cats c CROSS JOIN months m LEFT JOIN cells ON cells.category = c.category AND cells.year_month = m.year_month
