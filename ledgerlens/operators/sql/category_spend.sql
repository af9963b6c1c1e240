WITH c AS (SELECT category, category_label, CAST(SUM(cost) AS DECIMAL(18,2)) AS total
           FROM {shaped} WHERE NOT is_payment GROUP BY category, category_label)
SELECT category, category_label, total,
       CASE WHEN SUM(total) OVER () > 0 THEN 100.0 * CAST(total AS DOUBLE) / CAST(SUM(total) OVER () AS DOUBLE)
            ELSE 0.0 END AS share_pct,
       CAST(row_number() OVER (ORDER BY total DESC, category) AS INTEGER) AS rank
FROM c
