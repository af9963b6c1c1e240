WITH ym AS (SELECT year, month, SUM(cost) AS v FROM {shaped} WHERE NOT is_payment GROUP BY year, month),
yrs AS (SELECT year, row_number() OVER (ORDER BY year DESC) AS r FROM (SELECT DISTINCT year FROM ym)),
cur AS (SELECT ym.* FROM ym JOIN yrs USING (year) WHERE r = 1),
prv AS (SELECT ym.* FROM ym JOIN yrs USING (year) WHERE r = 2)
SELECT CAST(cur.month AS INTEGER) AS month_num,
       ['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'][cur.month] AS month_name,
       CAST(cur.year AS INTEGER) AS current_year, CAST(cur.v AS DECIMAL(18,2)) AS current_val,
       CAST(prv.year AS INTEGER) AS previous_year, CAST(prv.v AS DECIMAL(18,2)) AS previous_val,
       CAST(cur.v - prv.v AS DECIMAL(18,2)) AS delta,
       CASE WHEN prv.v <> 0 THEN 100.0 * CAST(cur.v - prv.v AS DOUBLE) / CAST(prv.v AS DOUBLE) ELSE 0.0 END AS delta_pct
FROM cur JOIN prv USING (month)
