SELECT line_id, date_buy, id, holder, category_label, cost,
       CASE WHEN total_installments > 1 THEN CAST(installment AS VARCHAR) || '/' || CAST(total_installments AS VARCHAR)
            ELSE 'Single payment' END AS installment_label
FROM {shaped}
