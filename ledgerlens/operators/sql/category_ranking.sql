SELECT category, category_label, CAST(SUM(cost) AS DECIMAL(18,2)) AS total,
       CAST(row_number() OVER (ORDER BY SUM(cost) DESC, category) AS INTEGER) AS rank
FROM {shaped} WHERE NOT is_payment AND cost > 0 GROUP BY category, category_label
