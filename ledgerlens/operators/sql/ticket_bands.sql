WITH pos AS (SELECT * FROM {shaped} WHERE NOT is_payment AND cost > 0),
bands AS (SELECT * FROM (VALUES ('up to 50',1),('50–100',2),('100–250',3),('250–500',4),('500–1k',5),('1k+',6)) v(band, band_pos)),
per AS (SELECT CASE WHEN cost >= 1000 THEN 6 WHEN cost >= 500 THEN 5 WHEN cost >= 250 THEN 4
                    WHEN cost >= 100 THEN 3 WHEN cost >= 50 THEN 2 ELSE 1 END AS band_pos,
               COUNT(*) AS tx, SUM(cost) AS t FROM pos GROUP BY 1),
g AS (SELECT SUM(cost) AS g FROM pos)
SELECT band, CAST(band_pos AS INTEGER) AS band_pos, COALESCE(tx, 0) AS tx, CAST(COALESCE(t, 0) AS DECIMAL(18,2)) AS total,
       CASE WHEN COALESCE(g.g, 0) = 0 THEN 0.0 ELSE 100.0 * CAST(COALESCE(t, 0) AS DOUBLE) / CAST(g.g AS DOUBLE) END AS share_pct
FROM bands LEFT JOIN per USING (band_pos), g
