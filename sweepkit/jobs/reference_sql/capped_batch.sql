-- Non-survivors of the 500 duplicate groups with the lowest survivor ids.
WITH g AS (
    SELECT post_id, meta_key, meta_value, min(meta_id) AS kept
    FROM postmeta GROUP BY post_id, meta_key, meta_value HAVING count(*) > 1
), sel AS (SELECT * FROM g ORDER BY kept LIMIT 500)
SELECT m.meta_id, m.post_id, m.meta_key, m.meta_value, sel.kept AS kept_meta_id
FROM postmeta m
JOIN sel ON m.post_id IS NOT DISTINCT FROM sel.post_id
        AND m.meta_key IS NOT DISTINCT FROM sel.meta_key
        AND m.meta_value IS NOT DISTINCT FROM sel.meta_value
WHERE m.meta_id <> sel.kept
