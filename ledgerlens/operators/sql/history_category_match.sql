WITH m AS (SELECT DISTINCT upper(trim(raw_id)) AS id FROM raw_lines WHERE upper(trim(raw_id)) <> ''),
h AS (SELECT upper(trim(id)) AS id, lower(trim(category)) AS category, motivation, date, line_id FROM card_ledger
      WHERE lower(trim(category)) NOT IN ('not_found', '')),
w AS (SELECT id, category, motivation FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY date DESC NULLS LAST, category, line_id) AS r FROM h) WHERE r = 1)
SELECT m.id, w.category, w.motivation FROM m JOIN w USING (id)
