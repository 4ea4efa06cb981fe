-- Members of groups equal in owner, key and value (NULLs equal) but the lowest id.
SELECT meta_id, comment_id, meta_key, meta_value
FROM (SELECT *, min(meta_id) OVER (PARTITION BY comment_id, meta_key, meta_value) AS survivor FROM commentmeta)
WHERE meta_id <> survivor
