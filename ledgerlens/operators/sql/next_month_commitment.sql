WITH fi AS ({future_installments}),
nm AS (SELECT MIN(future_month) AS m FROM fi),
nxt AS (SELECT CAST(COALESCE(SUM(cost), 0) AS DECIMAL(18,2)) AS c, COUNT(*) AS n FROM fi WHERE future_month = (SELECT m FROM nm))
SELECT (SELECT COUNT(*) FROM fi) > 0 AS has_data,
       COALESCE((SELECT m FROM nm), 'N/A') AS next_month,
       nxt.c AS next_month_cost, 10000.0 AS reference_limit,
       CAST(nxt.c AS DOUBLE) - 10000.0 AS diff_from_limit,
       100.0 * CAST(nxt.c AS DOUBLE) / 10000.0 AS pct_of_limit,
       nxt.c > 10000 AS is_over_limit, nxt.n AS num_installments,
       CAST(COALESCE((SELECT SUM(cost) FROM fi), 0) AS DECIMAL(18,2)) AS total_future_debt,
       (SELECT COUNT(DISTINCT future_month) FROM fi) AS months_count,
       COALESCE((SELECT MAX(future_month) FROM fi), 'N/A') AS max_future_month
FROM nxt
