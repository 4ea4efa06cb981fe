-- Comment attributes whose comment does not exist.
SELECT m.meta_id, m.comment_id, m.meta_key, m.meta_value
FROM commentmeta m
WHERE NOT EXISTS (SELECT 1 FROM comments c WHERE c.comment_ID = m.comment_id)
