-- Raw text lines typed into bronze lines.
SELECT row_seq, invoice_date AS date,
       COALESCE(CASE WHEN regexp_matches(trim(raw_date), '^\d{1,2}/\d{1,2}/\d{4}$')
                     THEN try_strptime(trim(raw_date), '%d/%m/%Y')::DATE END,
                CASE WHEN regexp_matches(trim(raw_date), '^\d{1,2}/\d{1,2}/\d{2}$')
                     THEN try_strptime(trim(raw_date), '%d/%m/%y')::DATE END,
                CASE WHEN regexp_matches(trim(raw_date), '^\d{4}-\d{2}-\d{2}$')
                     THEN try_strptime(trim(raw_date), '%Y-%m-%d')::DATE END,
                invoice_date) AS date_buy,
       upper(trim(raw_id)) AS id, trim(raw_portador) AS source_debt,
       COALESCE(TRY_CAST(replace(regexp_replace(regexp_replace(replace(raw_cost, 'R$', ''), '\s', '', 'g'), '\.', '', 'g'), ',', '.')
                         AS DECIMAL(18,2)), 0) AS cost,
       COALESCE(TRY_CAST(TRY_CAST(trim(split_part(replace(raw_installment, '/', ' de '), ' de ', 1)) AS DOUBLE) AS INTEGER), 0) AS installment,
       CASE WHEN strpos(replace(raw_installment, '/', ' de '), ' de ') > 0
            THEN COALESCE(TRY_CAST(TRY_CAST(trim(split_part(replace(raw_installment, '/', ' de '), ' de ', 2)) AS DOUBLE) AS INTEGER), 0)
            ELSE 0 END AS total_installments,
       source_file
FROM raw_lines
