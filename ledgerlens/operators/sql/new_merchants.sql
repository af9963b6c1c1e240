WITH pos AS (SELECT * FROM {shaped} WHERE NOT is_payment AND cost > 0),
months AS (SELECT year_month FROM (SELECT DISTINCT year_month FROM {shaped}) ORDER BY year_month DESC LIMIT 3),
st AS (SELECT MIN(year_month) AS start FROM months),
per AS (SELECT id, MIN(year_month) AS fm FROM pos GROUP BY id)
SELECT p.id, MAX(p.category) AS category, MIN(p.date_buy) AS first, COUNT(*) AS tx, CAST(SUM(p.cost) AS DECIMAL(18,2)) AS total
FROM pos p JOIN per USING (id), st
WHERE p.year_month IN (SELECT year_month FROM months) AND per.fm >= st.start
  AND (SELECT MIN(year_month) FROM pos) < st.start
GROUP BY p.id
