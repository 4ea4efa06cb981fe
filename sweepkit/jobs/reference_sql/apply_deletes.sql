-- The post-attribute snapshot after removing the orphan attributes.
SELECT m.meta_id, m.post_id, m.meta_key, m.meta_value
FROM postmeta m
WHERE EXISTS (SELECT 1 FROM posts p WHERE p.ID = m.post_id)
