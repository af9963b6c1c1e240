SELECT year_month, cost,
       AVG(CAST(cost AS DOUBLE)) OVER (ORDER BY year_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS moving_avg
FROM (SELECT year_month, CAST(SUM(cost) AS DECIMAL(18,2)) AS cost FROM {shaped}
      WHERE NOT is_payment GROUP BY year_month) m
