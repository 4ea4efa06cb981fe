-- Attributes of trashed comments.
SELECT m.meta_id, m.comment_id, m.meta_key, m.meta_value
FROM commentmeta m
WHERE m.comment_id IN (SELECT comment_ID FROM comments WHERE comment_approved = 'trash')
