WITH months AS (SELECT DISTINCT year_month FROM {shaped}),
per AS (SELECT year_month, SUM(cost) FILTER (WHERE NOT is_installment) AS s, SUM(cost) FILTER (WHERE is_installment) AS i
        FROM {shaped} WHERE NOT is_payment AND cost > 0 GROUP BY year_month)
SELECT year_month, CAST(COALESCE(s, 0) AS DECIMAL(18,2)) AS single, CAST(COALESCE(i, 0) AS DECIMAL(18,2)) AS installments
FROM months LEFT JOIN per USING (year_month)
