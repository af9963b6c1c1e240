SELECT d.id,
       (SELECT a.canonical FROM merchant_aliases a, unnest(a.patterns) AS p(pat)
        WHERE p.pat <> '' AND strpos(upper(d.id), upper(p.pat)) > 0 ORDER BY a.position LIMIT 1) AS canonical,
       COUNT(*) AS lines
FROM card_ledger d GROUP BY d.id
