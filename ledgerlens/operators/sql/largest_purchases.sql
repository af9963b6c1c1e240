SELECT CAST(row_number() OVER (ORDER BY cost DESC, line_id) AS INTEGER) AS rank,
       line_id, date_buy, id, cost, category_label, installment, total_installments
FROM {shaped} WHERE NOT is_payment
ORDER BY cost DESC, line_id LIMIT 10
