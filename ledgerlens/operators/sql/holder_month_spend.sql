WITH months AS (SELECT DISTINCT year_month FROM {shaped}),
pos AS (SELECT year_month, CASE WHEN holder = '' THEN 'No cardholder' ELSE holder END AS holder, cost
        FROM {shaped} WHERE NOT is_payment AND cost > 0),
cells AS (SELECT year_month, holder, SUM(cost) AS c FROM pos GROUP BY year_month, holder),
holders AS (SELECT DISTINCT holder FROM cells)
SELECT m.year_month, h.holder, CAST(COALESCE(c.c, 0) AS DECIMAL(18,2)) AS cost
FROM months m CROSS JOIN holders h LEFT JOIN cells c ON c.year_month = m.year_month AND c.holder = h.holder
