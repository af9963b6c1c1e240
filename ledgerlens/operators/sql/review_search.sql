SELECT line_id, id, category, motivation FROM card_ledger
WHERE strpos(lower(id), 'atacad') > 0 AND lower(trim(category)) = 'groceries'
