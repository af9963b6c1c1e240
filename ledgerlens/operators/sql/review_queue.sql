WITH f AS (SELECT line_id, id, date, category,
                  (category IS NULL OR lower(trim(category)) IN ('', 'not_found', 'pending', 'none')) AS needs_review
           FROM card_ledger)
SELECT line_id, id, date, category, needs_review,
       row_number() OVER (ORDER BY needs_review DESC, id ASC NULLS FIRST, date DESC NULLS LAST, line_id) AS queue_pos,
       (SELECT COUNT(*) FROM f WHERE needs_review) AS open_count
FROM f
