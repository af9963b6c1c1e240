SELECT 'holder' AS kind, holder AS value, holder AS label, CAST(row_number() OVER (ORDER BY holder) AS INTEGER) AS position
FROM (SELECT DISTINCT holder FROM {shaped} WHERE trim(holder) <> '')
UNION ALL
SELECT 'category', category, category_label,
       CAST(row_number() OVER (ORDER BY category = 'not_found', category_label, category) AS INTEGER)
FROM (SELECT DISTINCT category, category_label FROM {shaped})
