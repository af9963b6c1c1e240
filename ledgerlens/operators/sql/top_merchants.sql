WITH pos AS (SELECT * FROM {shaped} WHERE NOT is_payment AND cost > 0),
per AS (SELECT id, CAST(SUM(cost) AS DECIMAL(18,2)) AS total_spent, COUNT(*) AS tx_count FROM pos GROUP BY id),
mode AS (SELECT id, category FROM (
           SELECT id, category, row_number() OVER (PARTITION BY id ORDER BY COUNT(*) DESC, category) AS r
           FROM pos GROUP BY id, category) WHERE r = 1)
SELECT CAST(row_number() OVER (ORDER BY total_spent DESC, id) AS INTEGER) AS rank,
       per.id, total_spent, tx_count, mode.category
FROM per JOIN mode USING (id)
ORDER BY total_spent DESC, id LIMIT 10
