-- Shaped ledger: repeats dropped (least ingested_at, line_id per charge key),
-- holder/category normalised, merchant aliases collapsed, period and flags added.
SELECT line_id, date, date_buy, id, holder, cost, installment, total_installments, source_file,
       category, lb.label AS category_label, motivation, categorized_by,
       CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       strftime(date, '%Y-%m') AS year_month, strftime(date_buy, '%Y-%m') AS buy_year_month,
       (total_installments > 1 OR installment > 0) AS is_installment,
       is_payment, (cost < 0 AND NOT is_payment) AS is_refund,
       dayname(date_buy) AS day_of_week, CAST(day(date_buy) AS INTEGER) AS day
FROM (
  SELECT k.*,
         (strpos(upper(k.id), 'PAGAMENTO') > 0 OR strpos(upper(k.id), 'PAGTO') > 0
          OR strpos(upper(k.id), 'PAYMENT') > 0) AS is_payment
  FROM (
    SELECT line_id, date, date_buy,
           COALESCE((SELECT a.canonical FROM merchant_aliases a, unnest(a.patterns) AS p(pat)
                     WHERE p.pat <> '' AND strpos(upper(d.id), upper(p.pat)) > 0
                     ORDER BY a.position LIMIT 1), d.id) AS id,
           COALESCE(trim(source_debt), '') AS holder, cost, installment, total_installments, source_file,
           CASE WHEN lower(trim(category)) IN (SELECT category FROM category_labels)
                THEN lower(trim(category)) ELSE 'not_found' END AS category,
           motivation, categorized_by
    FROM card_ledger d
    QUALIFY row_number() OVER (PARTITION BY date, date_buy, id, source_debt, cost, installment,
                                            total_installments, source_file
                               ORDER BY ingested_at, line_id) = 1
  ) k
) s
LEFT JOIN category_labels lb USING (category)
