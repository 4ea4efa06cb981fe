-- Surviving replies of trashed comments, walked up to the first ancestor not trashed.
WITH RECURSIVE removed AS (
    SELECT comment_ID AS id, comment_parent AS parent FROM comments WHERE comment_approved = 'trash'
), walk(cid, old_parent, cur, depth) AS (
    SELECT c.comment_ID, c.comment_parent, c.comment_parent, 0
    FROM comments c
    WHERE c.comment_approved <> 'trash' AND c.comment_parent IN (SELECT id FROM removed)
    UNION ALL
    SELECT w.cid, w.old_parent, r.parent, w.depth + 1
    FROM walk w JOIN removed r ON r.id = w.cur
    WHERE w.depth < 100000
)
SELECT cid AS comment_ID, old_parent, cur AS new_parent
FROM walk
WHERE cur NOT IN (SELECT id FROM removed)
