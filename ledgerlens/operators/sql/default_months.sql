SELECT year_month, CAST(r AS INTEGER) AS rank FROM (
  SELECT year_month, row_number() OVER (ORDER BY year_month DESC) AS r FROM (SELECT DISTINCT year_month FROM {shaped}))
WHERE r <= 12
