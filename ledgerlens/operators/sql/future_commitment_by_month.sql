WITH fi AS ({future_installments}),
per AS (SELECT future_month, category_label, CAST(SUM(cost) AS DECIMAL(18,2)) AS cost FROM fi GROUP BY future_month, category_label)
SELECT future_month, category_label, cost,
       CAST(SUM(cost) OVER (PARTITION BY future_month) AS DECIMAL(18,2)) AS month_total,
       SUM(cost) OVER (PARTITION BY future_month) > 10000 AS over_limit
FROM per
