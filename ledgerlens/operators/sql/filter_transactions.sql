SELECT line_id, year_month, id, holder, category, cost, is_installment, is_payment, is_refund
FROM {shaped}
WHERE year_month IN (SELECT year_month FROM (SELECT DISTINCT year_month FROM {shaped}) ORDER BY year_month DESC LIMIT 6)
  AND category IN ('food', 'transport') AND NOT is_payment AND strpos(lower(id), 'corrida') > 0
