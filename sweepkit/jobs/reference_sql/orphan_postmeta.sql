-- Post attributes whose post does not exist (owner 0 and NULL included).
SELECT m.meta_id, m.post_id, m.meta_key, m.meta_value
FROM postmeta m
WHERE NOT EXISTS (SELECT 1 FROM posts p WHERE p.ID = m.post_id)
