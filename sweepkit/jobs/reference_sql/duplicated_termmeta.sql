-- Repeated term attributes but the one with the lowest id.
SELECT * EXCLUDE (first_id) FROM (SELECT *, min(meta_id) OVER (PARTITION BY term_id, meta_key, meta_value) AS first_id FROM termmeta)
WHERE meta_id <> first_id
