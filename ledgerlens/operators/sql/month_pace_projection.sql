WITH eff AS (SELECT * FROM {shaped} WHERE NOT is_payment),
m AS (SELECT year_month, SUM(cost) AS c, row_number() OVER (ORDER BY year_month DESC) AS r FROM eff GROUP BY year_month),
s AS (SELECT MAX(year_month) FILTER (WHERE r = 1) AS current_month, MAX(c) FILTER (WHERE r = 1) AS mtd,
             AVG(CAST(c AS DOUBLE)) FILTER (WHERE r BETWEEN 2 AND 4) AS hist FROM m),
d AS (SELECT MAX(date) AS d FROM eff),
p AS (SELECT current_month, CAST(day(d) AS INTEGER) AS days_elapsed, CAST(day(last_day(d)) AS INTEGER) AS days_in_month,
             CAST(COALESCE(mtd, 0) AS DECIMAL(18,2)) AS mtd_spend,
             CAST(COALESCE(mtd, 0) AS DOUBLE) / day(d) * day(last_day(d)) AS projected_total,
             COALESCE(hist, 0.0) AS historical_avg FROM s, d)
SELECT *, CASE WHEN historical_avg > 0 THEN 100.0 * (projected_total - historical_avg) / historical_avg ELSE 0.0 END AS pace_delta_pct,
       CASE WHEN historical_avg > 0 AND 100.0 * (projected_total - historical_avg) / historical_avg > 15 THEN 'hot'
            WHEN historical_avg > 0 AND 100.0 * (projected_total - historical_avg) / historical_avg < -15 THEN 'cold'
            ELSE 'normal' END AS status
FROM p
