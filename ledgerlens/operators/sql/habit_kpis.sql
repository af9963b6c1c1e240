WITH pos AS (SELECT * FROM {shaped} WHERE NOT is_payment AND cost > 0),
nm AS (SELECT COUNT(DISTINCT year_month) AS n FROM {shaped})
SELECT CAST(COALESCE(SUM(cost), 0) AS DECIMAL(18,2)) AS total, COUNT(*) AS count,
       CAST(COUNT(*) AS DOUBLE) / GREATEST(1, (SELECT n FROM nm)) AS per_month,
       CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE CAST(SUM(cost) AS DOUBLE) / COUNT(*) END AS avg_ticket,
       COALESCE(quantile_cont(CAST(cost AS DOUBLE), 0.5), 0.0) AS median_ticket,
       CASE WHEN COALESCE(SUM(cost), 0) = 0 THEN 0.0
            ELSE 100.0 * CAST(COALESCE(SUM(cost) FILTER (WHERE is_installment), 0) AS DOUBLE) / CAST(SUM(cost) AS DOUBLE) END AS installment_share,
       COUNT(DISTINCT id) AS merchants
FROM pos
