-- Term attributes whose term is gone.
SELECT * FROM termmeta m WHERE NOT EXISTS (SELECT 1 FROM terms t WHERE t.term_id = m.term_id)
