WITH m AS (SELECT id, year_month, SUM(cost) AS s FROM {shaped} WHERE NOT is_payment AND cost > 0 GROUP BY id, year_month),
per AS (SELECT id, COUNT(*) AS n, AVG(CAST(s AS DOUBLE)) AS a, STDDEV_POP(CAST(s AS DOUBLE)) AS sd FROM m GROUP BY id),
rec AS (SELECT * FROM per WHERE n >= 3 AND a > 0 AND sd / a <= 0.35)
SELECT COUNT(*) AS merchants, COALESCE(SUM(a), 0.0) AS monthly, 12 * COALESCE(SUM(a), 0.0) AS yearly FROM rec
