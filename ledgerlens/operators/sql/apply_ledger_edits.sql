WITH e AS (SELECT line_id, w.c AS category, w.m AS motivation FROM (
             SELECT line_id, arg_max({'c': category, 'm': motivation}, (edited_at, edit_id)) AS w
             FROM ledger_edits GROUP BY line_id))
SELECT l.line_id, l.id, l.cost,
       CASE WHEN e.line_id IS NOT NULL THEN e.category ELSE l.category END AS category,
       CASE WHEN e.line_id IS NOT NULL THEN e.motivation ELSE l.motivation END AS motivation,
       l.categorized_by, e.line_id IS NOT NULL AS edited
FROM card_ledger l LEFT JOIN e USING (line_id)
