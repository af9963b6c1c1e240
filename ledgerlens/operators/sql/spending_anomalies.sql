WITH pos AS (SELECT * FROM {shaped} WHERE NOT is_payment AND cost > 0),
st AS (SELECT category, AVG(CAST(cost AS DOUBLE)) AS category_avg, STDDEV_POP(CAST(cost AS DOUBLE)) AS sd, COUNT(*) AS n
       FROM pos GROUP BY category HAVING COUNT(*) >= 5 AND STDDEV_POP(CAST(cost AS DOUBLE)) > 0)
SELECT line_id, date_buy, id, cost, category, category_label,
       (CAST(cost AS DOUBLE) - category_avg) / sd AS z_score, category_avg
FROM pos JOIN st USING (category)
WHERE (CAST(cost AS DOUBLE) - category_avg) / sd > 2.5
