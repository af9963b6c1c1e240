WITH pos AS (SELECT * FROM {shaped} WHERE NOT is_payment AND cost > 0),
g AS (SELECT SUM(cost) AS allt, SUM(cost) FILTER (WHERE category = 'not_found') AS nft FROM pos)
SELECT id, COUNT(*) AS tx, CAST(SUM(cost) AS DECIMAL(18,2)) AS total, MAX(date_buy) AS last,
       CASE WHEN COALESCE(MAX(g.allt), 0) = 0 THEN 0.0 ELSE 100.0 * CAST(SUM(cost) AS DOUBLE) / CAST(MAX(g.allt) AS DOUBLE) END AS share_pct,
       CASE WHEN COALESCE(MAX(g.allt), 0) = 0 THEN 0.0 ELSE 100.0 * CAST(MAX(g.nft) AS DOUBLE) / CAST(MAX(g.allt) AS DOUBLE) END AS all_share_pct
FROM pos, g WHERE category = 'not_found' GROUP BY id
