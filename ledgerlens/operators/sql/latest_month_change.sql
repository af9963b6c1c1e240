WITH m AS (SELECT year_month, SUM(cost) AS c, row_number() OVER (ORDER BY year_month DESC) AS r
           FROM {shaped} WHERE NOT is_payment GROUP BY year_month),
s AS (SELECT MAX(year_month) FILTER (WHERE r = 1) AS latest_month, MAX(c) FILTER (WHERE r = 1) AS latest,
             MAX(c) FILTER (WHERE r = 2) AS prev, COUNT(*) AS n FROM m)
SELECT latest_month, CAST(latest AS DECIMAL(18,2)) AS latest,
       CAST(CASE WHEN n >= 2 AND prev > 0 THEN prev END AS DECIMAL(18,2)) AS previous,
       CASE WHEN n >= 2 AND prev > 0 THEN 100.0 * CAST(latest - prev AS DOUBLE) / CAST(prev AS DOUBLE) END AS delta_pct,
       CASE WHEN n >= 2 AND prev > 0 AND latest > prev THEN 'bad'
            WHEN n >= 2 AND prev > 0 AND latest < prev THEN 'good' ELSE 'neutral' END AS tone
FROM s
