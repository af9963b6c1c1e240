WITH eff AS (SELECT * FROM {shaped} WHERE NOT is_payment),
base AS (
  SELECT CAST(COALESCE(SUM(cost), 0) AS DECIMAL(18,2)) AS total_spent,
         CAST(COALESCE(SUM(cost) FILTER (WHERE cost > 0), 0) AS DECIMAL(18,2)) AS gross_spent,
         CAST(COALESCE(SUM(cost) FILTER (WHERE cost < 0), 0) AS DECIMAL(18,2)) AS total_refunds,
         COUNT(*) FILTER (WHERE cost > 0) AS total_tx,
         COUNT(DISTINCT year_month) AS nm,
         CAST(COALESCE(SUM(cost) FILTER (WHERE is_installment), 0) AS DECIMAL(18,2)) AS installment_spent
  FROM eff),
months AS (SELECT year_month, SUM(cost) AS t, row_number() OVER (ORDER BY year_month DESC) AS r
           FROM eff GROUP BY year_month),
m AS (SELECT MAX(t) FILTER (WHERE r = 1) AS latest, MAX(t) FILTER (WHERE r = 2) AS prev, COUNT(*) AS n FROM months),
top AS (SELECT category_label, SUM(cost) AS t FROM eff WHERE category_label IS NOT NULL
        GROUP BY category_label ORDER BY t DESC, category_label LIMIT 1)
SELECT total_spent, gross_spent, total_refunds, total_tx,
       CASE WHEN total_tx = 0 THEN 0.0 ELSE CAST(total_spent AS DOUBLE) / total_tx END AS avg_tx,
       CAST(GREATEST(1, nm) AS INTEGER) AS num_months,
       CAST(total_spent AS DOUBLE) / GREATEST(1, nm) AS avg_monthly_spent,
       CAST(COALESCE(m.latest, 0) AS DECIMAL(18,2)) AS latest_m_val,
       CAST(CASE WHEN m.n >= 2 THEN m.latest - m.prev ELSE 0 END AS DECIMAL(18,2)) AS mom_delta_val,
       CASE WHEN m.n >= 2 AND m.prev > 0 THEN 100.0 * CAST(m.latest - m.prev AS DOUBLE) / CAST(m.prev AS DOUBLE)
            ELSE 0.0 END AS mom_delta_pct,
       COALESCE((SELECT category_label FROM top), 'N/A') AS top_cat_name,
       CAST(COALESCE((SELECT t FROM top), 0) AS DECIMAL(18,2)) AS top_cat_val,
       CASE WHEN total_spent > 0 THEN 100.0 * CAST((SELECT t FROM top) AS DOUBLE) / CAST(total_spent AS DOUBLE)
            ELSE 0.0 END AS top_cat_pct,
       installment_spent,
       CASE WHEN total_spent > 0 THEN 100.0 * CAST(installment_spent AS DOUBLE) / CAST(total_spent AS DOUBLE)
            ELSE 0.0 END AS installment_pct
FROM base, m
